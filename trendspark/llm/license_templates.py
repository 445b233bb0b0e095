"""Default notice templates for ``licenses``, by SPDX identifier. Pass a custom table to detect other licences."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UNRECOGNISED = "NOASSERTION"

# A template with this identifier matches a passage without reporting it as a notice.
MENTION_ONLY = "NONE"

# "All rights reserved" often appears at the start of a notice that goes on to grant a licence.
RIGHTS_RESERVED = "LicenseRef-Proprietary"

# Licence family names. A notice must contain all of those in its template.
FAMILY_NAME_PATTERN = r"\b(?:apache|boost|bsd|cc|creative|eclipse|gnu|[al]?gpl|isc|mit|mozilla|psf|python|unlicense|zlib)\b"

# Versions, clause counts and restriction keywords. A notice must contain exactly the same set as its template.
DISTINGUISHING_TERM_PATTERN = (
    r"(?<=version |gpl |apache |apache license |mozilla public license |by |nc |nd |sa )\d(?:\.\d)?\b"
    r"|\b\d(?:\.\d)?(?= clause| international| unported| generic)"
    r"|\b(?:lesser|library general|affero|documentation license|nc|nd|sa|noderiv\w*|sharealike"
    r"|noncommercial|non commercial|endorse|advertising materials|evil)\b"
)

# Licence names as they appear in one-line notices.
NAMES = {
    "MIT": ["the MIT License"],
    "Apache-2.0": [
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "ISC": ["the ISC License"],
    "MPL-1.1": ["the Mozilla Public License, version 1.1"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "GPL-1.0": ["the GNU General Public License, version 1"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GPLv3"],
    "LGPL-2.0": ["the GNU Library General Public License, version 2"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1", "the LGPLv2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "the LGPLv3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the AGPLv3"],
    "GFDL-1.2": ["the GNU Free Documentation License, version 1.2"],
    "GFDL-1.3": ["the GNU Free Documentation License, version 1.3"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0"],
    "EPL-1.0": ["the Eclipse Public License v1.0"],
    "EPL-2.0": ["the Eclipse Public License v2.0"],
    "BSL-1.0": ["the Boost Software License, Version 1.0"],
    "PSF-2.0": ["the Python Software Foundation License Version 2"],
    "Zlib": ["the zlib License"],
    "Unlicense": ["the Unlicense"],
}

# Phrasings of one-line notices. Each name is also a template on its own, without the leading article.
PHRASES = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
)

# Titles of the licences whose full texts are long.
TITLES = {
    "Apache-2.0": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "MPL-1.1": "MOZILLA PUBLIC LICENSE Version 1.1",
    "MPL-2.0": "Mozilla Public License Version 2.0",
    "GPL-1.0": "GNU GENERAL PUBLIC LICENSE Version 1, February 1989",
    "GPL-2.0": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "GPL-3.0": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "LGPL-2.0": "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991",
    "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "AGPL-3.0": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "CC0-1.0": "CC0 1.0 Universal",
}

# The standard headers or the operative paragraphs of the licences themselves.
_GNU = """This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version. This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution. {} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED."""

_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_ADVERTISING = """3. All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the copyright holder. 4"""

TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.""",
    "BSD-2-Clause": _BSD.format(""),
    "BSD-3-Clause": _BSD.format(_NO_ENDORSEMENT),
    "BSD-4-Clause": _BSD.format(_NO_ENDORSEMENT.replace("3", _ADVERTISING)),
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE
IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE.""",
    "MPL-1.1": """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you
may not use this file except in compliance with the License. You may obtain a copy of the License at
http://www.mozilla.org/MPL/""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "GPL-1.0": _GNU.format(work="program", name="General Public License", version="1"),
    "GPL-2.0": _GNU.format(work="program", name="General Public License", version="2"),
    "GPL-3.0": _GNU.format(work="program", name="General Public License", version="3"),
    "LGPL-2.0": _GNU.format(
        work="library", name="Library General Public License", version="2"
    ),
    "LGPL-2.1": _GNU.format(
        work="library", name="Lesser General Public License", version="2.1"
    ),
    "LGPL-3.0": _GNU.format(
        work="library", name="Lesser General Public License", version="3"
    ),
    "AGPL-3.0": _GNU.format(
        work="program", name="Affero General Public License", version="3"
    ),
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
for any purpose, commercial or non-commercial, and by any means.""",
    "Zlib": """Permission is granted to anyone to use this software for any purpose, including commercial applications,
and to alter it and redistribute it freely, subject to the following restrictions: 1. The origin of this software must
not be misrepresented; you must not claim that you wrote the original software.""",
    RIGHTS_RESERVED: "All rights reserved.",
}

# The GNU grant sentence, which many headers use on its own, and the licences that it can name.
_GNU_GRANT = """you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free
Software Foundation; {either}version {version}"""
_GNU_NAMES = {
    "GPL-2.0": "General Public License",
    "GPL-3.0": "General Public License",
    "LGPL-2.0": "Library General Public License",
    "LGPL-2.1": "Lesser General Public License",
    "LGPL-3.0": "Lesser General Public License",
    "AGPL-3.0": "Affero General Public License",
}

# Passages of full licence texts that mention other licences. Matching them avoids false positives for those licences.
CROSS_REFERENCES = (
    "with a work licensed under version 3 of the GNU Affero General Public License into a single combined work",
    "with a work licensed under version 3 of the GNU General Public License into a single combined work",
    "It also counts as the successor of the GNU Library Public License, version 2, hence the version",
    "so that they refer to the ordinary GNU General Public License, version 2, instead of to this License",
    """Secondary License means either the GNU General Public License, Version 2.0, the GNU Lesser General Public
License, Version 2.1, the GNU Affero General Public License, Version 3.0, or any later versions of those licenses.""",
)


def default_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates, one row per notice, with ``license`` and ``text`` columns."""
    notices = [
        *TEXTS.items(),
        *TITLES.items(),
        *((MENTION_ONLY, passage) for passage in CROSS_REFERENCES),
        *(
            (spdx_id, phrase.format(name))
            for spdx_id, names in NAMES.items()
            for name in names
            for phrase in PHRASES
        ),
        *(
            (spdx_id, re.sub("^(the|a) ", "", name))
            for spdx_id, names in NAMES.items()
            for name in names
        ),
        *(
            (
                spdx_id,
                _GNU_GRANT.format(
                    name=name, either=either, version=spdx_id.partition("-")[2]
                ),
            )
            for spdx_id, name in _GNU_NAMES.items()
            for either in ("", "either ")
        ),
    ]
    licenses, texts = (F.lit(list(column)) for column in zip(*notices))
    return (
        spark.range(0, 1, 1, 1)
        .select(F.inline(F.arrays_zip(licenses, texts)))
        .toDF("license", "text")
    )
