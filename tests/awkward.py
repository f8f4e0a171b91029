"""Small test tables covering edge cases. All names, contact details and malformed values are synthetic."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

from tests.support import RECEIVED_AT, make_booking_row, make_staging_row, write_tables

NBSP = "\N{NO-BREAK SPACE}"
LATER_TIMESTAMP = datetime(2026, 3, 1)

CUSTOMERS = [
    (1, "Walk-in Guest", "walkin@studio.example", None, None),
    (2, f"  ana{NBSP}\tCRUZ-díaz ", " ANA@Example.com ", "(999) 000-1", "individual"),
    (3, "Ana Cruz", "ana@example.com", "999 000 2", "individual"),
    (4, 'Dan "Danny" O\'Neil, Jr.', "", "9990002", "unknown"),
    (5, "N/A", "None", "--", ""),
    (6, "line\r\nbreak\\", None, None, " padded "),
    (7, "ロペヌ ロヌピ", None, "9990007", "agency"),
    (-8, "Án Never", None, "9990001", "student"),
    (2**40, "ben diaz", None, None, "household"),
    *((100 + n, f"Joan {n % 3}", None, "9990000000", "household") for n in range(30)),
]

PACKAGES = [
    ("solo", "portrait", Decimal("100")),
    ("duo", "portrait", Decimal("200")),
    ("family", None, Decimal("300")),
    ("soirée", "party", None),
    ("Zed", "party", Decimal("50")),
    ("xy", "unsold", Decimal("1")),
]

ADDONS = [
    ("print 4x6", Decimal("10")),
    ("frame", None),
    ('canvas 16", framed', Decimal("5.25")),
    ("z", Decimal("1")),
]

BOOKINGS = [
    make_booking_row(1, 2, "solo", "2022-01-31", "120"),
    make_booking_row(2, 2, "duo", "2022-07-30", "200", notes="two\nlines \N{CAMERA}"),
    make_booking_row(3, 2, "duo", "2023-01-25", "0", recorded="2023-06-01T00:00"),
    make_booking_row(5, 2, None, "2025-06-30", "10.01", status=None),
    make_booking_row(4, 2, "soirée", "2025-06-30", status=""),
    make_booking_row(6, 2, "family", "2025-07-01"),
    make_booking_row(7, 3, "solo", "2024-02-29", "-5"),
    make_booking_row(8, 3, "Zed", "2025-12-27"),
    make_booking_row(9, 4, "duo", "2024-12-31", "9999999999.99"),
    make_booking_row(10, 4, "retired", "2025-12-28"),
    make_booking_row(11, 5, None, "2024-10-03"),
    make_booking_row(12, 6, "solo", "2025-01-01"),
    make_booking_row(13, 7, "", "2025-07-01"),
    make_booking_row(14, 2**41, "Zed", "2024-12-01"),
    make_booking_row(15, 2**40, "solo", "2022-10-03", recorded="2022-12-31T23:59:59"),
    *(
        make_booking_row(
            20 + n, 1, PACKAGES[n % 5][0], f"2024-{n % 12 + 1:02}-15", str(50 * (n % 7))
        )
        for n in range(40)
    ),
    *(
        make_booking_row(
            70 + n,
            100 + n % 9,
            PACKAGES[n % 2][0],
            f"{2023 + n % 3}-{n % 11 + 2:02}-01",
        )
        for n in range(24)
    ),
    *(make_booking_row(2**35 + n, 129, "solo", "2024-12-02") for n in range(8)),
]

BOOKING_ADDONS = [
    (1, "print 4x6", 1, None),
    (1, "print 4x6", 1, None),
    (2, "frame", 0, None),
    (3, "frame", 2, Decimal("0")),
    (3, "frame", 1, None),
    (9, 'canvas 16", framed', 3, Decimal("15.75")),
    (11, "gone", -1, Decimal("1")),
    (999, "frame", 1, Decimal("7")),
    *(
        (20 + n, addon, 1, Decimal("10"))
        for n in range(9)
        for addon, _ in ADDONS[: 2 + n % 3]
    ),
]

STAGING_BOOKINGS = [
    make_staging_row(2, 1, day="2022-01-31", price="120", email="ANA@example.com"),
    make_staging_row(
        3, 1, day="2022-01-31", price="121", addons="Print 4x6 X2; frame;; print 4x6"
    ),
    make_staging_row(
        3,
        1,
        day="2022-01-31",
        price="121",
        addons="Print 4x6 X2; frame;; print 4x6",
        received=LATER_TIMESTAMP,
    ),
    make_staging_row(
        2, 1, batch=2, day="2022-01-31", price="120", name=None, phone="999-000-2"
    ),
    make_staging_row(3, 1, batch=2, price="-0.01", package="never loaded"),
    make_staging_row(
        4,
        2,
        package=None,
        status=None,
        price="0",
        addons=f"N/A; none ;x2;{NBSP}z{NBSP}x0;a x1234567890",
    ),
    make_staging_row(5, 500, file="Z.xlsx", package="slo", name=f"BEN{NBSP} Diaz"),
    make_staging_row(
        5,
        500,
        file="é.xlsx",
        package="soiree",
        name="Ben  Diaz ",
        email=" ",
        addons="farme; ;frame x3",
    ),
    make_staging_row(
        9,
        501,
        sheet="week 10",
        name="New Person",
        email="new@example.org",
        package="Solo",
    ),
    make_staging_row(
        2,
        501,
        sheet="week 2",
        name="New Person",
        email="new@example.org",
        package="\N{CAMERA}duo",
    ),
    make_staging_row(
        10, 502, batch=3, name=None, email="NEW@example.org", package="y", addons=""
    ),
    make_staging_row(11, 503, batch=3, name=None, email="", package=""),
    make_staging_row(12, 15, batch=3, phone="9990000000", addons="q"),
    make_staging_row(2, None, batch=4, name=None, day=None, price=None, addons="zzzz"),
    make_staging_row(
        2,
        None,
        batch=4,
        name=None,
        day=None,
        price=None,
        addons="zzzz",
        received=LATER_TIMESTAMP,
    ),
]

COLUMN_ALIASES = [
    ("Ref", "booking_id", 1),
    ("Réf", "booking_id", 2),
    ("No", "booking_id", 2),
    ("Name", "full_name", 1),
    (" NAME", "status", 9),
    ("E-mail", "email", 1),
    ("Phone", "phone", 1),
    ("Date", "session_date", 1),
    ("Package", "package_id", 1),
    ("Add-ons", "addons_text", 1),
    ("Total: 'net' ($)", "total_price", 5),
    ("Total", "total_price", 1),
    ("Remark", "remarks", 1),
]

_DATES = [
    "2026-01-05",
    "1/5/2026",
    "01/05/2026",
    "46027",
    "2026-02-30",
    "2026-1-5",
    "13/1/2026",
    "4602",
    "2026-01-05 9:00",
]
_PRICES = [
    "$1,250.505",
    "-0.005",
    "€ 12",
    "1.",
    ".5",
    "1e3",
    "free",
    "12345678901234567",
    "-₱3.2",
    "+4",
    "n/A",
]
_IDS = ["007", "1" * 18, "1" * 19, "-1", "1.0", "\N{ARABIC-INDIC DIGIT ONE}", " 12\n"]

_CELLS = [
    [],
    [(None, "x"), ("", " "), ("Unknown", None), ("Remark", "kept out")],
    [("No", "3"), ("RÉF", "2"), ("Ref", None), ("Ref.", "9")],
    [("Réf", "2"), (f"{NBSP}ref\t", "n/a"), ("Total: 'net' ($)", "5"), ("Total", "")],
    [
        ("Name", " élodie  o'NEIL-smith\n"),
        ("Name", "second"),
        ("E-mail", "A@B.example"),
        ("Phone", "ext."),
    ],
    [
        ("Package", f"Family{NBSP}SOIRÉE"),
        ("Add-ons", "Frame  X2"),
        ("Phone", "+999 (1) 2"),
        ("E -mail", "x"),
    ],
    *([("Date", text)] for text in _DATES),
    *([("Total", text)] for text in _PRICES),
    *(
        [("Ref", text), ("Name", "Ana"), ("Date", "46027"), ("Total", "0")]
        for text in _IDS
    ),
]

SHEET_ROWS = [
    (1 + n % 2, f"{n % 3}.xlsx", "S", n + 2, RECEIVED_AT, cells)
    for n, cells in enumerate(_CELLS)
]
SHEET_ROWS += [(*row[:4], LATER_TIMESTAMP, row[5]) for row in SHEET_ROWS[::4]]

_LINES = [
    "booking_id,customer_id,package_id",
    "",
    " ",
    '1,2,solo,2025-06-30,100,,"Cruz, ""Ana""",, portrait ,frame,2,10.5',
    '1,2,solo,2025-06-30,100,,"Cruz, ""Ana""",, portrait ,frame,2,10.5',
    '1,2,solo,2025-06-30,100,,,,,"canvas 16"", framed",,',
    '"2","2","",2025-07-01,"-0.50","""","",back\\slash,#,,,""',
    "3,3,duo,2024-02-29,0,,,,,,,",
    "4,3,,2024-02-29,007.1,,,,,frame,-1,",
    "5,4,duo,2025-12-28,1,,,,,,,",
    '6,2,solo,2025-06-30,100,,say "hi",,,,,',
    '6,2,solo,2025-06-30,100,,"open,,,,,',
    '6,2,solo,2025-06-30,100,,"closed" late,,,,,',
    '6,2,solo,2025-06-30,100,,,,,,,"',
    '6,2,solo,2025-06-30,100,,,,,,,,"',
    "6,2,solo,2025-06-30,100,,,,,,",
    "6,2,solo,2025-06-30,100,,,,,,,,",
    ",2,solo,2025-06-30,100,,,,,,,",
    "6,2,solo,2025-02-29,100,,,,,,,",
    "6,2,solo,2025-6-30,100,,,,,,,",
    "6,2,solo,2025-06-30,1.005,,,,,,,",
    "6,2,solo,2025-06-30,1e2,,,,,,,",
    "6, 2,solo,2025-06-30,100,,,,,,,",
    "6,2,solo,2025-06-30,100,,,,,frame,1.0,",
    "99999999999999999999,2,solo,2025-06-30,100,,,,,,,",
    "6,2,solo,2025-06-30,100,,,,,,,12345678901234567",
    '7,4,duo,2025-01-01,1,,"' + 'long "" text, ' * 20_000 + '",,,,,',
]

EXTRACT_LINES = [("a.csv", n, text) for n, text in enumerate(_LINES, start=1)]
EXTRACT_LINES += [
    ("b.csv", 1, "1,3,duo,2025-05-01,90,,,,,frame,,"),
    ("B.csv", 7, "3,3,solo,2023-01-01,5,,,,,z,4,1"),
]

ACCOUNT_REVIEWS = [
    (1, 3, 2, "merge", RECEIVED_AT),
    (2, 3, 4, "merge", LATER_TIMESTAMP),
    (3, 4, 3, "separate", RECEIVED_AT),
    (4, 4, 2, "separate", LATER_TIMESTAMP),
    (5, 5, 6, "merge", RECEIVED_AT),
    (6, 6, 5, None, RECEIVED_AT),
    (7, 7, 7, "merge", RECEIVED_AT),
    (8, 7, 2**41, "merge", RECEIVED_AT),
    (9, 7, 1, "Merge", RECEIVED_AT),
    (10, 2**40, -8, "merge", RECEIVED_AT),
    *((20 + n, 100 + n, 100 + (n + 1) % 30, "merge", RECEIVED_AT) for n in range(30)),
]


def write_edge_case_tables(output_dir: Path) -> str:
    return write_tables(
        output_dir,
        customers=CUSTOMERS,
        packages=PACKAGES,
        addons=ADDONS,
        bookings=BOOKINGS,
        booking_addons=BOOKING_ADDONS,
        staging_bookings=STAGING_BOOKINGS,
        column_aliases=COLUMN_ALIASES,
        sheet_rows=SHEET_ROWS,
        extract_lines=EXTRACT_LINES,
        account_reviews=ACCOUNT_REVIEWS,
    )
