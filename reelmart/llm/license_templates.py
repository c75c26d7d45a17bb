"""Notice templates for detecting common licenses.

Square brackets mark required words, which distinguish similar licenses. A match must contain all of them.
"""

from __future__ import annotations

from typing import NamedTuple

PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"


class LicenseTemplate(NamedTuple):
    license: str
    category: str
    text: str


# SPDX identifier, category, and the license names used in one-line notices.
LICENSE_NAMES = (
    ("MIT", PERMISSIVE, ("the [MIT] License",)),
    ("ISC", PERMISSIVE, ("the [ISC] License",)),
    (
        "Apache-2.0",
        PERMISSIVE,
        ("the [Apache] License, Version [2].0", "the [Apache] [2].0 License"),
    ),
    ("BSD-2-Clause", PERMISSIVE, ("the [BSD] [2]-Clause License",)),
    ("BSD-3-Clause", PERMISSIVE, ("the [BSD] [3]-Clause License",)),
    ("CC0-1.0", PERMISSIVE, ("[CC0] 1.0 Universal",)),
    ("MPL-2.0", COPYLEFT, ("the [Mozilla] Public License, v. [2].0",)),
    ("GPL-2.0", COPYLEFT, ("the [GNU General] Public License, version [2]",)),
    ("GPL-3.0", COPYLEFT, ("the [GNU General] Public License, version [3]",)),
    ("LGPL-2.1", COPYLEFT, ("the GNU [Lesser General] Public License, version [2.1]",)),
    ("LGPL-3.0", COPYLEFT, ("the GNU [Lesser General] Public License, version [3]",)),
    ("AGPL-3.0", COPYLEFT, ("the GNU [Affero General] Public License, version [3]",)),
)
# Require "under" to avoid matching texts that only mention a license.
NOTICE_PREFIXES = ("licensed [under]", "released [under]", "distributed [under]")

# Creative Commons variants: abbreviation, full name and category. Each exists in the versions below.
CREATIVE_COMMONS = (
    ("BY", "Attribution", PERMISSIVE),
    ("BY-SA", "Attribution-ShareAlike", COPYLEFT),
    ("BY-ND", "Attribution-NoDerivatives", RESTRICTED),
    ("BY-NC", "Attribution-NonCommercial", RESTRICTED),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", RESTRICTED),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", RESTRICTED),
)
CREATIVE_COMMONS_VERSIONS = ("3.0", "4.0")

# Standard license grants and file headers.
MIT_GRANT = """Permission is hereby granted, [free of charge], to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions"""
APACHE_HEADER = """Licensed under the [Apache] License, Version [2].0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at"""
BSD_TWO_CLAUSES = """Redistribution and use in [source and binary] forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""
BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
[endorse or promote] products derived from this software without specific prior written permission."""
MPL_HEADER = """This Source Code Form is subject to the terms of the [Mozilla] Public License, v. [2].0. If a copy of
the MPL was not distributed with this file, You can obtain one at"""
UNLICENSE_GRANT = (
    "This is free and [unencumbered] software released into the public domain."
)
GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the GNU [{kind}] Public
License as published by the Free Software Foundation, either version [{version}] of the License, or (at your option)
any later version."""

# Title lines of the full license texts.
LICENSE_TITLES = (
    ("Apache-2.0", PERMISSIVE, "[Apache] License Version [2].0, January [2004]"),
    ("CC0-1.0", PERMISSIVE, "Creative Commons [Legal Code CC0] 1.0 Universal"),
    ("GPL-2.0", COPYLEFT, "[GNU General] Public License Version [2], June [1991]"),
    ("GPL-3.0", COPYLEFT, "[GNU General] Public License Version [3], 29 June [2007]"),
    (
        "LGPL-2.0",
        COPYLEFT,
        "GNU [Library General] Public License Version [2], June [1991]",
    ),
    (
        "LGPL-2.1",
        COPYLEFT,
        "GNU [Lesser General] Public License Version [2.1], February [1999]",
    ),
    (
        "LGPL-3.0",
        COPYLEFT,
        "GNU [Lesser General] Public License Version [3], 29 June [2007]",
    ),
    (
        "AGPL-3.0",
        COPYLEFT,
        "GNU [Affero General] Public License Version [3], 19 November [2007]",
    ),
    (
        "GFDL-1.2",
        COPYLEFT,
        "GNU [Free Documentation] License Version [1.2], November 2002",
    ),
    (
        "GFDL-1.3",
        COPYLEFT,
        "GNU [Free Documentation] License Version [1.3], 3 November 2008",
    ),
)

NOTICES = (
    *(LicenseTemplate(*title) for title in LICENSE_TITLES),
    *(
        LicenseTemplate(spdx_id, category, f"{prefix} {name}")
        for spdx_id, category, names in LICENSE_NAMES
        for name in names
        for prefix in NOTICE_PREFIXES
    ),
    *(
        LicenseTemplate(f"CC-{abbrev}-{version}", category, f"licensed [under] {name}")
        for abbrev, full_name, category in CREATIVE_COMMONS
        for version in CREATIVE_COMMONS_VERSIONS
        for name in (
            f"[CC {abbrev} {version}]",
            f"a Creative Commons [{full_name} {version}] International License",
        )
    ),
    LicenseTemplate("MIT", PERMISSIVE, MIT_GRANT),
    LicenseTemplate("Apache-2.0", PERMISSIVE, APACHE_HEADER),
    LicenseTemplate("BSD-2-Clause", PERMISSIVE, BSD_TWO_CLAUSES),
    LicenseTemplate(
        "BSD-3-Clause", PERMISSIVE, f"{BSD_TWO_CLAUSES} {BSD_THIRD_CLAUSE}"
    ),
    LicenseTemplate("MPL-2.0", COPYLEFT, MPL_HEADER),
    LicenseTemplate(
        "GPL-2.0", COPYLEFT, GNU_HEADER.format(kind="General", version="2")
    ),
    LicenseTemplate(
        "GPL-3.0", COPYLEFT, GNU_HEADER.format(kind="General", version="3")
    ),
    LicenseTemplate(
        "LGPL-2.0", COPYLEFT, GNU_HEADER.format(kind="Library General", version="2")
    ),
    LicenseTemplate(
        "LGPL-2.1", COPYLEFT, GNU_HEADER.format(kind="Lesser General", version="2.1")
    ),
    LicenseTemplate(
        "LGPL-3.0", COPYLEFT, GNU_HEADER.format(kind="Lesser General", version="3")
    ),
    LicenseTemplate(
        "AGPL-3.0", COPYLEFT, GNU_HEADER.format(kind="Affero General", version="3")
    ),
    LicenseTemplate("Unlicense", PERMISSIVE, UNLICENSE_GRANT),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", RESTRICTED, "[All rights reserved]."
    ),
)
SPDX_TAGS = dict.fromkeys(
    notice._replace(text=f"[SPDX-License-Identifier: {notice.license}]")
    for notice in NOTICES
)
TEMPLATES = (*NOTICES, *SPDX_TAGS)
