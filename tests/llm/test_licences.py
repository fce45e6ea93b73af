"""Tests for licence lookup by canonical digest. The copyright holders are fictional."""

import hashlib
import textwrap
from collections import Counter
from pathlib import Path

import pytest

from kindred.llm import licence_texts as texts
from kindred.llm.licences import builtin_licences, read_licences, scan_licences
from tests.llm.corpus import (
    assert_no_python_udfs,
    make_edge_case_documents,
    generate_text,
)

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
BSD = texts.TEXTS["BSD-3-Clause"][0]
REFORMATTED_BSD = (
    BSD.replace("1.", "(a)")
    .replace("2.", "*")
    .replace("3.", "iii)")
    .replace(" and\n", " &\n")
).replace("COPYRIGHT HOLDER OR", "COPYRIGHT OWNER OR")
COMMENTED_MIT = textwrap.indent(
    "© Example Ltd\n" + textwrap.fill(texts.MIT.upper(), 50), " * "
)
REFORMATTED_MIT = (
    texts.MIT.replace('"', "”")
    .replace("\n", "\r\n")
    .replace("sublicense", "sub-licence")
)
MPL = texts.MPL_HEADER.replace("https", "http")

# The licence text directory on Debian-based systems, and some of the licences it contains.
SYSTEM_LICENCES_DIR = Path("/usr/share/common-licenses")
LONG_LICENCES = {
    "Apache-2.0": "Apache-2.0",
    "GPL-3": "GPL-3.0-only",
    "LGPL-2.1": "LGPL-2.1-only",
}

# Each case is (text, licence matching the full text, other licences found in the text).
CASES = [
    (f"MIT Licence\n\nCopyright (c) 2021 Jo Example\n{texts.MIT}", "MIT", []),
    (COMMENTED_MIT, "MIT", []),
    (REFORMATTED_MIT, "MIT", []),
    (
        f"Copyright 1999 Example\nAll rights reserved.\n{REFORMATTED_BSD}",
        "BSD-3-Clause",
        [ALL_RIGHTS_RESERVED],
    ),
    (texts.MIT.replace("free of charge", "for a fee"), None, []),
    (texts.MIT + "The Software shall be used for good.", None, []),
    (f"{generate_text(1, 30)}\n{MPL}\n{generate_text(2, 30)}", None, ["MPL-2.0"]),
    (
        f"{generate_text(3, 50_000)}\nLicensed under CC BY-NC 4.0.",
        None,
        ["CC-BY-NC-4.0"],
    ),
    (
        "// SPDX-License-Identifier: ISC\nx\n# released under the MIT licence",
        None,
        ["ISC", "MIT"],
    ),
    ("Copyright © 2020 Example. All Rights Reserved.", ALL_RIGHTS_RESERVED, []),
    ("This is not released under the MIT License.", None, []),
]


def test_variants_match_and_altered_terms_do_not(spark, numbered):
    result = scan_licences(
        numbered([text for text, *_ in CASES]), builtin_licences(spark)
    )
    assert_no_python_udfs(result)
    for row, (_, full_match, others) in zip(
        sorted(result.collect()), CASES, strict=True
    ):
        assert (row.licence_id, row.licence_ids) == (
            full_match,
            sorted({full_match, *others} - {None}),
        )


def test_reads_licences_from_directory_and_breaks_ties_by_id(spark, numbered, tmp_path):
    for name in ("B-1.0.txt", "A-1.0"):
        (tmp_path / name).write_text("Use it\nas you like.")
    licences = read_licences(spark, str(tmp_path))
    row = scan_licences(numbered(["USE IT, as you like"]), licences).first()
    assert (row.digest, row.licence_id) == (
        hashlib.sha256(b"useitasyoulike").hexdigest(),
        "A-1.0",
    )


@pytest.mark.skipif(
    not SYSTEM_LICENCES_DIR.is_dir(), reason="needs the system's licence texts"
)
def test_long_licences_match_with_or_without_appendix(spark, numbered):
    cases = []
    for name, licence_id in LONG_LICENCES.items():
        text = (SYSTEM_LICENCES_DIR / name).read_text()
        cases += [
            (
                "Copyright 2021 Jo Example\n" + text.replace("License", "Licence"),
                licence_id,
            ),
            ("".join(text.partition("END OF TERMS AND CONDITIONS")[:2]), licence_id),
            (text.replace("must", "may", 1), None),
        ]
    result = scan_licences(
        numbered([text for text, _ in cases]), builtin_licences(spark)
    )
    assert [row.licence_id for row in sorted(result.collect())] == [
        expected for _, expected in cases
    ]


def test_matches_licence_defined_only_by_digest(spark, numbered):
    scanned = scan_licences(numbered(["Use it as you like."]), builtin_licences(spark))
    licences = scanned.selectExpr(
        "'Own' AS licence_id", "string(NULL) AS text", "digest"
    )
    result = scan_licences(numbered(["USE IT, as you like", "Use it."]), licences)
    assert [row.licence_id for row in sorted(result.collect())] == ["Own", None]


def test_handles_edge_case_rows(odd_docs, no_docs, table):
    schema = "licence_id string, text string"
    licences = table(
        [("blank", "?"), ("null", None), (None, "x"), ("twin", generate_text(1, 40))],
        schema,
    )
    rows = scan_licences(odd_docs, licences).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in make_edge_case_documents()
    )
    assert sorted(row.doc_id for row in rows if row.licence_ids) == [4, 4, 5]
    assert sum(row.digest == hashlib.sha256().hexdigest() for row in rows) == 5
    assert scan_licences(no_docs, licences).collect() == []
    assert not any(
        row.licence_ids for row in scan_licences(odd_docs, table([], schema)).collect()
    )
