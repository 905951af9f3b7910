"""Test license scanning on a small synthetic file tree and on published license files and headers."""

import math
from collections import Counter
from pathlib import Path
from textwrap import indent

import pytest

from larder.llm.license_templates import FULL_TEXTS, FALLBACK_LICENSE, TEMPLATES
from larder.llm.licenses import scan_licenses
from tests.llm.corpus import generate_text, table, with_conflicting_columns

FILES_SCHEMA = "doc_id bigint, path string, text string"
LICENSE_TEXTS = dict(TEMPLATES)
# License files and headers as shipped by these projects. None is identical to a template.
PUBLISHED_LICENSES = {
    "d3": "ISC",
    "glibc": "LGPL-2.1",
    "msgpack": "Apache-2.0",
    "portable-snippets": "CC0-1.0",
    "protobuf": "BSD-3-Clause",
    "py4j": "BSD-3-Clause",
    "pygments": "BSD-2-Clause",
    "pyyaml": "MIT",
}


def run_license_scan(spark, rows, **options):
    return scan_licenses(
        with_conflicting_columns(table(spark, rows, FILES_SCHEMA)), **options
    ).collect()


def test_file_notice_takes_precedence_and_other_files_inherit_nearest_license(spark):
    header = "".join(
        f"# {line.strip()}\n" for line in LICENSE_TEXTS["GPL-2.0"].split("\n")
    )
    cases = [
        (
            "top/LICENSE",
            f"Copyright 2020 Nobody\n\n{LICENSE_TEXTS['MIT']}",
            "MIT",
            "license_file",
            "top/LICENSE",
        ),
        ("top/a/b/deep.py", "print(1)", "MIT", "inherited", "top/LICENSE"),
        ("/top//./null.py", None, "MIT", "inherited", "top/LICENSE"),
        ("top/gpl.py", f"{header}\nprint(2)", "GPL-2.0", "notice", "top/gpl.py"),
        (
            "top/talk.md",
            "My driving licence ran out last week.",
            "MIT",
            "inherited",
            "top/LICENSE",
        ),
        (
            "top/x/COPYING.txt",
            "Licensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "license_file",
            "top/x/COPYING.txt",
        ),
        ("top/x/y/empty.py", "", "CC-BY-NC-4.0", "inherited", "top/x/COPYING.txt"),
        ("top/xy/sibling.py", "", "MIT", "inherited", "top/LICENSE"),
        (
            "top/own/LICENSE",
            "Ask me first.",
            "NOASSERTION",
            "license_file",
            "top/own/LICENSE",
        ),
        ("top/own/code.py", "", "NOASSERTION", "inherited", "top/own/LICENSE"),
        (
            "tie/LICENSE-1",
            "Released under the MIT License.",
            "MIT",
            "license_file",
            "tie/LICENSE-1",
        ),
        (
            "tie/LICENSE-2",
            "Released under the ISC License.",
            "ISC",
            "license_file",
            "tie/LICENSE-2",
        ),
        ("tie/code.py", "", "ISC", "inherited", "tie/LICENSE-2"),
        ("tie/code.py", "", "ISC", "inherited", "tie/LICENSE-2"),
        (
            "long.txt",
            f"{generate_text(1, 100_000)}\nSPDX-License-Identifier: MPL-2.0",
            "MPL-2.0",
            "notice",
            "long.txt",
        ),
        (
            "bsd.c",
            f"All rights reserved.\n{LICENSE_TEXTS['BSD-3-Clause']}",
            "BSD-3-Clause",
            "notice",
            "bsd.c",
        ),
        ("bare.txt", "nothing to see", None, None, None),
        (None, "ALL RIGHTS RESERVED", FALLBACK_LICENSE, "notice", None),
        (None, None, None, None, None),
    ]
    actual = run_license_scan(spark, [(None, path, text) for path, text, *_ in cases])
    expected = Counter((path, *result) for path, _, *result in cases)
    assert (
        Counter((row.path, row.license, row.basis, row.license_path) for row in actual)
        == expected
    )


def test_detects_license_of_each_template(spark):
    actual = run_license_scan(
        spark,
        [(doc_id, None, template) for doc_id, (_, template) in enumerate(TEMPLATES)],
    )
    assert [row.license for row in sorted(actual)] == [name for name, _ in TEMPLATES]


def test_detects_published_licenses_in_license_files_and_headers(spark):
    rows = []
    for project in PUBLISHED_LICENSES:
        text = (
            Path(__file__).parent / "published_licenses" / f"{project}.txt"
        ).read_text(encoding="utf-8")
        assert text not in {template for _, template in TEMPLATES}
        rows += [
            (1, f"{project}/LICENSE", text),
            (
                2,
                f"{project}/a.py",
                f"{indent(text, '# ')}\n\n{generate_text(1, 2_000)}",
            ),
        ]
    actual = {
        (row.path.partition("/")[0], row.license, row.basis)
        for row in run_license_scan(spark, rows)
    }
    assert actual == {
        (*pair, basis)
        for pair in PUBLISHED_LICENSES.items()
        for basis in ("license_file", "notice")
    }


def test_full_licenses_without_titles_are_detected_and_inherited(spark):
    names = [
        "Apache-2.0",
        "CC0-1.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "MPL-2.0",
        "Unlicense",
    ]
    # Synthetic input: full license texts with their opening lines removed.
    rows = [
        (1, f"{name}/COPYING", FULL_TEXTS[name].split("\n", 4)[4]) for name in names
    ]
    actual = run_license_scan(
        spark, rows + [(2, f"{name}/src/a.c", "") for name in names]
    )
    assert Counter((row.path.partition("/")[0], row.license) for row in actual) == {
        (name, name): 2 for name in names
    }


def test_license_title_takes_precedence_over_body_similarity(spark):
    # Synthetic input: the AGPL title followed by the GPL terms, most of which the AGPL shares.
    terms = (
        FULL_TEXTS["GPL-3.0"]
        .partition("END OF TERMS")[0]
        .replace("GNU GENERAL", "GNU AFFERO GENERAL")
    )
    (actual,) = run_license_scan(
        spark, [(1, "COPYING", terms.replace("29 June", "19 November"))]
    )
    assert actual.license == "AGPL-3.0"


def test_detects_common_headers_without_guessing_name_or_version(spark):
    license_reference = "license found in the\n// LICENSE file in the root directory of this source tree."
    bsd_notice = "Use of this source code is governed by a BSD-style\n// license that can be found in the LICENSE file."
    cases = [
        ("Copyright (c) Microsoft Corporation. Licensed under the MIT license.", "MIT"),
        (
            "# Licensed under the MIT License. See License.txt in the project root for\n# license information.",
            "MIT",
        ),
        (f"// This source code is licensed under the MIT {license_reference}", "MIT"),
        (":license: Apache 2.0, see LICENSE for more details.", "Apache-2.0"),
        ("GNU LIBRARY GENERAL PUBLIC LICENSE\nVersion 2, June 1991", "LGPL-2.0"),
        ("Released under the GNU General Public License.", "NOASSERTION"),
        ("Licensed under CC BY-NC 3.0.", "NOASSERTION"),
        (
            f"// This source code is licensed under the {license_reference}",
            "BSD-3-Clause",
        ),
        (
            f"// Copyright 2009 The Go Authors. All rights reserved.\n// {bsd_notice}",
            "BSD-3-Clause",
        ),
    ]
    rows = [(doc_id, f"top/{doc_id}.c", text) for doc_id, (text, _) in enumerate(cases)]
    *actual, _ = sorted(
        run_license_scan(
            spark, [*rows, (len(rows), "top/LICENSE", LICENSE_TEXTS["BSD-3-Clause"])]
        )
    )
    expected = [
        (name, "inherited" if name == "BSD-3-Clause" else "notice") for _, name in cases
    ]
    assert [(row.license, row.basis) for row in actual] == expected


def test_similarity_matches_tf_idf_cosine(spark):
    templates = [("A", "license alpha"), ("B", "license beta")]
    (actual,) = run_license_scan(
        spark, [(1, "file", "License alpha alpha other")], templates=templates
    )
    common_idf, rare_idf = math.log(2), math.log(3)
    alpha_weight = (1 + math.log(2)) * rare_idf
    cosine = (
        (common_idf * common_idf + alpha_weight * rare_idf)
        / math.hypot(common_idf, alpha_weight, rare_idf)
        / math.hypot(common_idf, rare_idf)
    )
    assert (actual.license, actual.similarity) == ("A", pytest.approx(cosine))


def test_empty_input_returns_no_rows(spark):
    assert run_license_scan(spark, []) == []
