"""Text templates for common licenses and license notices."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Template text that identifies `license`. A match must contain every `required` word in its expected position."""

    license: str
    text: str
    required: str = ""


# (SPDX identifier, name used in notices, required words that distinguish it from similar licenses)
LICENSE_NAMES = (
    ("MIT", "the MIT License", "MIT"),
    ("ISC", "the ISC License", "ISC"),
    ("BSD-2-Clause", "the BSD 2-Clause License", "BSD 2"),
    ("BSD-3-Clause", "the BSD 3-Clause License", "BSD 3"),
    ("Apache-2.0", "the Apache License, Version 2.0", "Apache 2"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0", "Mozilla 2"),
    ("GPL-2.0", "the GNU General Public License, version 2", "GNU General 2"),
    ("GPL-3.0", "the GNU General Public License, version 3", "GNU General 3"),
    ("LGPL-2.1", "the GNU Lesser General Public License, version 2.1", "Lesser 2 1"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3", "Lesser 3"),
    ("AGPL-3.0", "the GNU Affero General Public License, version 3", "Affero 3"),
    ("CC0-1.0", "CC0 1.0", "CC0"),
    *(
        (f"CC-{terms}-{version}", f"CC {terms} {version}", f"CC {terms} {version}")
        for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
        for version in ("3.0", "4.0")
    ),
)

# The Free Software Foundation licenses share the same file header.
GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as "
    "published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
    "later version."
)
GNU_LICENSES = (
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)

MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software."""

ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""

BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at"""

MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
of the MPL was not distributed with this file, You can obtain one at"""

UNLICENSE_TEXT = """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any means."""

TEMPLATES = (
    *(
        LicenseTemplate(spdx_id, f"{prefix} under {name}", required)
        for spdx_id, name, required in LICENSE_NAMES
        for prefix in ("Licensed", "Released", "This work is licensed")
    ),
    *(
        LicenseTemplate(
            spdx_id, GNU_HEADER.format(kind=kind, version=version), f"{kind} {version}"
        )
        for spdx_id, kind, version in GNU_LICENSES
    ),
    LicenseTemplate("MIT", MIT_TEXT),
    LicenseTemplate("ISC", ISC_TEXT),
    LicenseTemplate("BSD-2-Clause", BSD_TEXT),
    LicenseTemplate("BSD-3-Clause", f"{BSD_TEXT}\n{BSD_THIRD_CLAUSE}", "endorse"),
    LicenseTemplate("Apache-2.0", APACHE_HEADER, "Apache 2"),
    LicenseTemplate("MPL-2.0", MOZILLA_HEADER, "Mozilla 2"),
    LicenseTemplate("Unlicense", UNLICENSE_TEXT),
    LicenseTemplate(
        "All-Rights-Reserved", "All rights reserved", "all rights reserved"
    ),
)
