import math
import re
import textwrap
from collections import Counter

import pytest

from queixario.llm.licensing.scan import scan_licenses
from queixario.llm.licensing.templates import (
    LICENSE_NAMES,
    STANDARD_TEXTS,
    LICENSE_TITLES,
    LicenseTemplate,
)
from tests.llm.samples import prose
from tests.support import assert_same_rows

# The copyright holder is fictitious.
COPYRIGHT_NOTICE = (
    "Copyright (c) 2021 Example Widgets and Friends. All rights reserved."
)


def files(spark, rows):
    df = spark.createDataFrame(rows, "repo string, path string, text string")
    return df.selectExpr(
        "*",
        *(
            f"'mine' AS {name}"
            for name in ("file", "directory", "license", "_own", "_key")
        ),
    )


def test_identifies_licenses_in_files_headers_and_notices(spark):
    rows = []
    for license, text in STANDARD_TEXTS.items():
        header = textwrap.indent(
            f"{COPYRIGHT_NOTICE}\n\n{textwrap.fill(text, 76)}", " * "
        )
        rows += [
            (license, "LICENSE.md", f"{COPYRIGHT_NOTICE}\n\n{text}"),
            (license, "main.c", f"/*\n{header}\n */\nint x;"),
        ]
    disclaimer = STANDARD_TEXTS["GPL-3.0"].partition("later version.")[2]
    for license, title in LICENSE_TITLES.items():
        rows.append(
            (
                license,
                "COPYING",
                f"{title.upper()}\r\n\r\n{prose(2, 900)}\n\n{disclaimer}",
            )
        )
    for license, names in LICENSE_NAMES.items():
        rows.append(
            (license, "tagged.py", f"# SPDX-License-Identifier: {license}\nx = 1")
        )
        rows += [
            (license, "notes.txt", f"{prose(1)}\nThis page is licensed under {name}.")
            for name in names
        ]
    scanned_df = scan_licenses(files(spark, rows))
    assert_same_rows(
        scanned_df.select("license", "path", "license_origin"),
        [(*row[:2], "own") for row in rows],
    )
    assert scanned_df.filter("repo != license").isEmpty()


def test_distinguishes_licenses_from_more_permissive_or_newer_variants(spark):
    notices = {
        "CC-BY-ND-4.0": "Text licensed under CC BY-ND 4.0.",
        "CC-BY-NC-SA-4.0": "// SPDX-License-Identifier: CC-BY-NC-SA-4.0",
        "CC-BY-SA-3.0": "Available under the Creative Commons Attribution-ShareAlike 3.0 Unported License.",
        "EPL-2.0": "Made available under the Eclipse Public License 2.0",
        "LGPL-2.0": "Licensed under the GNU Library General Public License, version 2.",
        "MPL-1.1": "Subject to the Mozilla Public License Version 1.1",
    }
    scanned_df = scan_licenses(
        files(
            spark, [(license, "a.txt", notice) for license, notice in notices.items()]
        )
    )
    assert dict(scanned_df.select("repo", "license").collect()) == {
        license: license for license in notices
    }


def test_multiline_notice_includes_lines_without_license_keywords(spark):
    gpl_prefix = (
        "This file is distributed under the terms of the GNU General Public License,"
    )
    notices = [
        ("GPL-2.0", f"{gpl_prefix}\nversion 2."),
        ("GPL-3.0", f"{gpl_prefix}\nversion 3."),
        ("GPL-3.0", f"# {gpl_prefix} version\r\n# 3\r\nx = 1"),
        ("CC-BY-NC-4.0", "Licensed under\nCC BY-NC 4.0."),
        ("CC-BY-NC-4.0", f"{prose(1)}\nLicensed under\nCC BY-NC 4.0. {prose(2)}"),
        ("CC-BY-ND-4.0", "Licensed under\nCC BY-ND 4.0.\nSome rights reserved."),
        (
            "LGPL-3.0",
            "Released under the GNU Lesser\nGeneral Public License, version 3.",
        ),
    ]
    for license, names in LICENSE_NAMES.items():
        wrapped_notices = (
            f"This work is licensed under the {name}.".replace(" ", "\n")
            for name in names
        )
        notices += [
            (license, f"{prose(1)}.\n{notice}\n{prose(2)}")
            for notice in wrapped_notices
        ]
    scanned_df = scan_licenses(
        files(spark, [(license, "a.txt", notice) for license, notice in notices])
    )
    assert [
        (row.repo, row.license)
        for row in scanned_df.collect()
        if row.repo != row.license
    ] == []


def test_inherits_license_from_nearest_ancestor_directory(strained):
    mit = STANDARD_TEXTS["MIT"]
    isc = STANDARD_TEXTS["ISC"]
    expected = [
        ("a", "LICENSE", mit, "MIT", "LICENSE"),
        ("a", "src/deep/down/x.py", "", "MIT", "LICENSE"),
        ("a", "src/deep/down/x.py", "", "MIT", "LICENSE"),
        ("a", "src/license.py", "def check_license(): ...", "MIT", "LICENSE"),
        ("a", "vendor/COPYING", isc, "ISC", "vendor/COPYING"),
        ("a", "vendor/LICENCE", isc, "ISC", "vendor/LICENCE"),
        ("a", "./vendor//lib/y.c", None, "ISC", "vendor/COPYING"),
        ("a", "vendored/y.c", "He lost his driving licence.", "MIT", "LICENSE"),
        (
            "a",
            "book",
            f"{prose(1, 50_000)}\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "book",
        ),
        ("a", "book", "All rights reserved.", "LicenseRef-All-Rights-Reserved", "book"),
        ("a", "secret/LICENSE", "Ask us first.", "NOASSERTION", "secret/LICENSE"),
        ("a", "secret/z.c", "", "NOASSERTION", "secret/LICENSE"),
        ("a", None, "", None, None),
        ("b", "src/x.py", "", None, None),
        (None, "LICENSE", isc, "ISC", "LICENSE"),
        (None, "x.py", "", "ISC", "LICENSE"),
    ]
    scanned_df = scan_licenses(files(strained, [row[:3] for row in expected])).filter(
        "file = 'mine' AND _own = _key"
    )
    assert_same_rows(
        scanned_df.select("repo", "path", "text", "license", "license_path"), expected
    )


def test_similarity_matches_tf_idf_cosine(spark):
    templates = [
        LicenseTemplate("A", "use it use it freely"),
        LicenseTemplate("B", "do not use it"),
    ]

    def count_terms(text):
        words = re.findall(r"\w+", text)
        return Counter([*words, *zip(words, words[1:])])

    def compute_tf_idf(text):
        doc_freq = Counter(
            term for template in templates for term in count_terms(template.text)
        )
        weights = {
            term: (1 + math.log(count))
            * (1 + math.log(3 / (1 + max(doc_freq[term], 1))))
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    text = "please use it freely"
    cosine = sum(
        weight * compute_tf_idf(templates[0].text).get(term, 0)
        for term, weight in compute_tf_idf(text).items()
    )
    row = scan_licenses(files(spark, [("r", "LICENSE", text)]), templates).first()
    assert (row.license, row.similarity) == ("A", pytest.approx(cosine))


def test_empty_table(spark):
    assert scan_licenses(files(spark, [])).isEmpty()
