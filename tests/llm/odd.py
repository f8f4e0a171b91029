"""Small test corpora covering edge cases. All texts are synthetic."""

import random

from pyspark.sql.functions import lit

from tests.support import create_df

DOCS_SCHEMA = "doc_id bigint, text string"

# Names that the operators use for their output and intermediate columns.
COLLIDING_COLUMN_NAMES = "row count key size kept score shard n_chars start weight bucket col ids grade host _input".split()


def prose(seed, n_words=120):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdéfgh", k=rng.randint(2, 6))) for _ in range(n_words)
    )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


TEXTS = {
    -(2**63): prose(1),
    -5: None,
    0: "",
    1: " \t\r\n\v\f",
    2: prose(1),
    3: prose(1).replace(" ", "  \n"),
    4: prose(1).replace(" ", "\t\n "),
    5: apply_random_edits(prose(1), 5, 1),
    6: "one",
    7: "two words",
    8: "a\N{NO-BREAK SPACE} b\N{IDEOGRAPHIC SPACE}  c\x85\n\x1c d\0e\N{LINE SEPARATOR} ",
    9: "ΟΔΟΣ. İstanbul's e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}x 3.14, 日本語 \N{CAMERA}! I'LL don't",
    10: "say <|endoftext|> and<|startoftext|>x <|ENDOFTEXT|>.",
    11: "a" * 3000 + "b" + "a" * 150,
    12: "la la la\n" * 80 + "#*$%&|<> \n \n \nla la la\r\n",
    13: prose(2, 60_000),
    14: f"{prose(3)} {prose(2, 60_000)[1001:1700]} {prose(4)}",
    2**63 - 1: prose(3),
}

# A null id, a duplicate row, and a duplicate id with conflicting text.
INVALID_ID_ROWS = [(None, prose(7)), (2, TEXTS[2]), (7, "two")]
ROWS = [*TEXTS.items(), *INVALID_ID_ROWS]


def create_documents_df(spark, rows=tuple(ROWS), schema=DOCS_SCHEMA):
    """Create a multi-partition DataFrame with extra columns whose names collide with those the operators use."""
    return (
        create_df(spark, rows, schema)
        .repartition(3)
        .withColumns({name: lit("extra") for name in COLLIDING_COLUMN_NAMES})
    )
