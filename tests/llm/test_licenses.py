import math
import random
import re
import textwrap
from collections import Counter
from importlib.metadata import distribution
from itertools import product

from tests.llm.corpus import random_text
from tests.support import assert_same_rows, collect_rows
from trendspark.llm.license_templates import TEXTS, TITLES
from trendspark.llm.licenses import scan_licenses

FILES_SCHEMA = (
    "doc_id bigint, repository string, path string, text string, license string"
)


def make_source_with_header(text: str) -> str:
    # The copyright holder is fictional.
    lines = [
        "Copyright (c) 2020 Example Holder. All rights reserved.",
        *text.splitlines(),
    ]
    return "".join(f"# {line}\n" for line in lines) + "\nimport os\n"


def detect_license_ids(table, texts: list[str], path: str = "f.py") -> list[str | None]:
    files = table(
        FILES_SCHEMA, *[(n, str(n), path, text, None) for n, text in enumerate(texts)]
    )
    return [
        spdx_id
        for _, spdx_id in sorted(
            collect_rows(scan_licenses(files), "doc_id", "license")
        )
    ]


def test_detects_notices_at_any_position_and_ignores_prose(table):
    cases = [
        (make_source_with_header(text), spdx_id) for spdx_id, text in TEXTS.items()
    ]
    cases += [
        (
            f"{random_text(1, 50_000)}\nReleased under the MIT License.\n{random_text(2, 50)}",
            "MIT",
        ),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            "GPL-3.0",
        ),
        (
            "Distributed under the GNU Lesser General Public Licence version 2.1",
            "LGPL-2.1",
        ),
        ("// SPDX-License-Identifier: BSD-3-Clause\r\nint x;", "BSD-3-Clause"),
        ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("Copyright 2021 Example Holder, licensed under CC BY 4.0", "CC-BY-4.0"),
        ("She lost her driving license under the sofa.", None),
        (random_text(3, 200), None),
        ("", None),
        (None, None),
    ]
    files = table(
        FILES_SCHEMA,
        *[(n, "r", f"{n}.py", text, "clash") for n, (text, _) in enumerate(cases)],
    )
    assert dict(collect_rows(scan_licenses(files), "doc_id", "license")) == {
        n: case[1] for n, case in enumerate(cases)
    }


def test_wrapped_header_score_includes_lines_without_keywords(table):
    def make_header(spdx_id, prefix, separator):
        # The copyright holder is fictional.
        text = TEXTS[spdx_id].replace("the copyright holder", "Acme Widgets Inc.")
        clauses = re.split(r" (?=\d\. |THIS SOFTWARE)", text)
        lines = separator.join(
            textwrap.fill(clause, 72 - len(prefix)) for clause in clauses
        ).splitlines()
        return "".join(f"{prefix}{line}\n" for line in lines) + "\nimport os\n"

    cases = list(
        product(["BSD-3-Clause", "BSD-2-Clause"], ["", "# ", "//     "], ["\n", "\n\n"])
    )
    assert detect_license_ids(table, [make_header(*case) for case in cases]) == [
        case[0] for case in cases
    ]


def test_detects_notice_surrounded_by_unrelated_text(table):
    before, after = (
        " ".join(re.findall(r"\w+", random_text(seed, 300))) for seed in (6, 7)
    )
    body = "".join(f"draw_{n} = distribution_{n}(conditions_{n})\n" for n in range(200))
    cases = [
        (f"{before} {' '.join(text.split())} {after}", spdx_id)
        for spdx_id, text in TEXTS.items()
    ]
    cases += [
        (f"{before} Released under the MIT License {after}", "MIT"),
        (f"{before} distributed under the GPLv3 {after}", "GPL-3.0"),
        (
            f"{before} all rights reserved {after}\nReleased under the MIT License.",
            "MIT",
        ),
        (f"var a=1;/*! MIT License */{body.replace('\n', ';')}", "MIT"),
        (make_source_with_header(TEXTS["Apache-2.0"]) + body, "Apache-2.0"),
        (f"{body}{TEXTS['Apache-2.0']}\n{body}", "Apache-2.0"),
        (f"{before} the otters were released under the bridge {after}", None),
        (body, None),
    ]
    assert detect_license_ids(table, [text for text, _ in cases]) == [
        spdx_id for _, spdx_id in cases
    ]


def test_detects_notice_on_copyright_line(table):
    # The copyright holders are fictional.
    cases = [
        (f"Copyright (c) 2020 Acme. {' '.join(text.split())}", spdx_id)
        for spdx_id, text in TEXTS.items()
    ]
    cases += [
        ("// Copyright 2020 Acme Inc. SPDX-License-Identifier: GPL-3.0", "GPL-3.0"),
        (
            "// Copyright 2020 Acme Inc. All rights reserved. SPDX-License-Identifier: ISC",
            "ISC",
        ),
        ("Copyright 2019, 2020 Acme Widget Works, MIT License", "MIT"),
        (
            "Copyright 2020 Acme under the GNU Affero General Public License version 3",
            "AGPL-3.0",
        ),
    ]
    texts = [*(text for text, _ in cases), "Copyright 2020 Acme Software Inc."]
    for path, fallback_id in (("f.c", None), ("LICENSE", "NOASSERTION")):
        assert detect_license_ids(table, texts, path) == [
            *(spdx_id for _, spdx_id in cases),
            fallback_id,
        ]


def test_files_inherit_from_nearest_license_file_in_repository(table):
    cases = [
        ("a", "LICENSE", TEXTS["MIT"], "MIT", "LICENSE", "own"),
        ("a", "x/y/z/deep.py", "", "MIT", "LICENSE", "inherited"),
        ("a", "x/y/z/deep.py", "", "MIT", "LICENSE", "inherited"),
        ("a", "x/license.py", None, "MIT", "LICENSE", "inherited"),
        ("a", "lib/COPYING.txt", TEXTS["GPL-2.0"], "GPL-2.0", "lib/COPYING.txt", "own"),
        ("a", "lib/LICENSE-old", None, "NOASSERTION", "lib/LICENSE-old", "own"),
        ("a", "./lib//sub/f.c", "", "GPL-2.0", "lib/COPYING.txt", "inherited"),
        (
            "a",
            "lib/g.c",
            make_source_with_header(TEXTS["ISC"]),
            "ISC",
            "lib/g.c",
            "own",
        ),
        ("a", "library/h.c", "", "MIT", "LICENSE", "inherited"),
        (
            "a",
            "closed/LICENSE",
            "Ask us first.",
            "NOASSERTION",
            "closed/LICENSE",
            "own",
        ),
        ("a", "closed/i.c", "", "NOASSERTION", "closed/LICENSE", "inherited"),
        (
            "c",
            "COPYING",
            f"{TITLES['LGPL-3.0']}\n \n{random_text(4, 2000)}",
            "LGPL-3.0",
            "COPYING",
            "own",
        ),
        ("a", None, "", None, None, "none"),
        ("b", "lib/j.c", "", None, None, "none"),
        (None, "LICENSE", TEXTS["MIT"], "MIT", "LICENSE", "own"),
        (None, "k.c", "", None, None, "none"),
    ]
    scanned = scan_licenses(
        table(FILES_SCHEMA, *[(None, *case[:3], None) for case in cases])
    )
    assert_same_rows(
        scanned.drop("doc_id", "similarity", "licenses"),
        [(*case[:2], *case[3:]) for case in cases],
    )


def test_distinguishes_license_versions_by_title(table):
    files = [
        (None, spdx_id, "LICENSE", f"{title}\n\n{random_text(5, 200)}", None)
        for spdx_id, title in TITLES.items()
    ]
    assert_same_rows(
        scan_licenses(table(FILES_SCHEMA, *files))["repository", "license"],
        list(zip(TITLES, TITLES)),
    )


def test_similarity_matches_tf_idf_cosine(table):
    templates = {"A": "license to use use freely", "B": "license to look only"}
    notice = "my license to use freely"

    def count_terms(text):
        words = text.split()
        return Counter([*words, *zip(words, words[1:])])

    def vectorize(text):
        doc_freq = {
            t: max(sum(t in count_terms(other) for other in templates.values()), 1)
            for t in count_terms(text)
        }
        weights = {
            t: (1 + math.log(n)) * (1 + math.log(3 / (1 + doc_freq[t])))
            for t, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    cosine = sum(
        weight * vectorize(templates["A"]).get(term, 0)
        for term, weight in vectorize(notice).items()
    )
    custom_templates = table("license string, text string", *templates.items())
    scanned = scan_licenses(
        table(FILES_SCHEMA, (1, "r", "f", notice, None)), custom_templates
    )
    assert_same_rows(scanned["license", "similarity"], [("A", round(cosine, 6))])


def read_installed_license(package: str) -> str:
    return next(
        file
        for file in distribution(package).files
        if "dist-info/licenses/LICENSE" in str(file)
    ).read_text()


def test_restrictive_licenses_are_not_classified_as_permissive(table):
    tag = "// SPDX-License-Identifier: "
    unknown = ["NOASSERTION"]
    # The copyright holder and the last two licenses are fictional.
    cases = [
        (
            "COPYING",
            f"{TITLES['GPL-3.0']}\n\n{random_text(8, 99)}\n\n{TEXTS['BSD-3-Clause']}",
            ["GPL-3.0", "BSD-3-Clause"],
        ),
        ("f.c", tag + "BSD-3-Clause AND GPL-3.0", ["BSD-3-Clause", "GPL-3.0"]),
        (
            "f.c",
            tag + "((GPL-2.0-only WITH Linux-syscall-note) OR MIT) */",
            ["GPL-2.0", "MIT"],
        ),
        ("f.c", tag + "SSPL-1.0", unknown),
        ("f.c", tag + "BUSL-1.1", unknown),
        ("f.c", tag + "CC-BY-ND-4.0", ["CC-BY-ND-4.0"]),
        ("f.c", tag + "BSD-4-Clause", ["BSD-4-Clause"]),
        (
            "f.c",
            "This program is made available under the terms of the Eclipse Public License v1.0",
            ["EPL-1.0"],
        ),
        ("f.md", "Licensed under CC BY-NC-SA 4.0.", ["CC-BY-NC-SA-4.0"]),
        ("f.md", "This work is licensed under CC BY-NC 3.0.", unknown),
        ("f.c", "Licensed under the Apache License, Version 1.1", unknown),
        (
            "f.c",
            TEXTS["MIT"].replace(
                "THE SOFTWARE IS", "It shall be used for Good, not Evil. IT IS"
            ),
            unknown,
        ),
        (
            "f.c",
            "Use of this software is governed by the Acme Source License included in acme.txt",
            unknown,
        ),
        (
            "f.c",
            "Copyright Acme. All rights reserved. Licensed under the Acme Public License, version 2.0.",
            unknown,
        ),
    ]
    files = [
        (n, str(n), f"sub/{name}", text) for n, (name, text, _) in enumerate(cases)
    ]
    files += [(None, str(n), "LICENSE", TEXTS["MIT"]) for n in range(len(cases))] + [
        (-1, "0", "sub/f.c", "")
    ]
    scanned = scan_licenses(table(FILES_SCHEMA, *files)).dropna(subset="doc_id")
    assert dict(collect_rows(scanned, "doc_id", "licenses")) == {-1: cases[0][2]} | {
        n: c[2] for n, c in enumerate(cases)
    }


def test_inherits_from_real_license_files_despite_all_rights_reserved_header(table):
    # The copyright holder is fictional.
    header = "// Copyright 2009 The Acme Authors. All rights reserved.\n// Use of this source code is governed by a "
    header += (
        "BSD-style\n// license that can be found in the LICENSE file.\n\npackage main\n"
    )
    cases = {
        "LICENSE": (TEXTS["BSD-3-Clause"], "BSD-3-Clause"),
        "LICENSE.MIT": (TEXTS["MIT"], "MIT"),
        "MIT-LICENSE": (TEXTS["MIT"], "MIT"),
        "COPYING.LIB": (TITLES["LGPL-2.1"], "LGPL-2.1"),
        "LICENSE.txt": (read_installed_license("pyarrow"), "Apache-2.0"),
        "LICENSE.rst": (
            "PYTHON SOFTWARE FOUNDATION LICENSE VERSION 2\n\n" + TEXTS["ISC"],
            "PSF-2.0",
        ),
    }
    files = [
        row
        for name, (text, _) in cases.items()
        for row in ((0, name, name, text), (1, name, "a/f.go", header))
    ]
    scanned = scan_licenses(table(FILES_SCHEMA, *files)).filter("doc_id = 1")
    expected = [(name, spdx_id, "inherited") for name, (_, spdx_id) in cases.items()]
    assert_same_rows(scanned["license_path", "license", "origin"], expected)


def test_random_repositories_match_brute_force(table):
    # The licenses are synthetic.
    rng = random.Random(9)
    vocabulary = ["".join(letters) for letters in product("kpt", "aeiou", "lmr")]
    templates = {name: ["license", *rng.choices(vocabulary, k=19)] for name in "ABCD"}

    def count_terms(words):
        return Counter([*words, *zip(words, words[1:])])

    doc_freq = Counter(
        term for words in templates.values() for term in count_terms(words)
    )

    def vectorize(words):
        weights = {
            t: (1 + math.log(n)) * (1 + math.log(5 / (1 + max(doc_freq[t], 1))))
            for t, n in count_terms(words).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def find_best_match(words):
        windows = [
            vectorize(words[start : start + 20]) for start in range(len(words) - 19)
        ]
        pairs = product(
            windows,
            {name: vectorize(words) for name, words in templates.items()}.items(),
        )
        scores = [
            (sum(w * other.get(t, 0) for t, w in window.items()), name)
            for window, (name, other) in pairs
        ]
        return max(
            ((round(score, 6), name) for score, name in scores if score >= 0.6),
            default=None,
        )

    texts = {}
    for index in range(150):
        path = "/".join(
            [
                *rng.choices("xy", k=rng.randrange(4)),
                rng.choice(["LICENSE", *[f"f{index}"] * 5]),
            ]
        )
        notice = list(rng.choice([*templates.values(), *[[]] * 4]))
        if notice:
            notice[rng.randrange(3, 17)] = rng.choice(vocabulary)
        texts[rng.choice("rst"), path] = ["before"] * 5 + notice + ["after"] * 5

    def resolve_license(repository, path):
        folders = path.split("/")[:-1]
        for candidate in [
            path,
            *[
                "/".join([*folders[:depth], "LICENSE"])
                for depth in range(len(folders), -1, -1)
            ],
        ]:
            match = find_best_match(texts.get((repository, candidate), []))
            if match or (
                (repository, candidate) in texts and candidate.endswith("LICENSE")
            ):
                return *(match or (None, "NOASSERTION")), candidate
        return None, None, None

    files = table(
        FILES_SCHEMA, *[(None, *key, " ".join(words)) for key, words in texts.items()]
    )
    scanned = scan_licenses(
        files,
        table(
            "license string, text string",
            *[(n, " ".join(templates[n])) for n in "ABCD"],
        ),
    )
    expected = [(*key, *resolve_license(*key)) for key in texts]
    assert_same_rows(
        scanned["repository", "path", "similarity", "license", "license_path"], expected
    )


def test_empty_input_returns_no_rows(table):
    assert scan_licenses(table(FILES_SCHEMA)).isEmpty()
