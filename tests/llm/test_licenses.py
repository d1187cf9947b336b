"""Tests for licence scanning. All copyright holders are fictional."""

import re
import textwrap

import pytest

from tallystar.llm import license_texts, licenses, queries
from tallystar.model import TEXT, build_schema
from tallystar.sources.literals import create_lookup_table
from tests.compare import rows, sorted_rows
from tests.llm.corpus import LONG_TEXT, documents, make_prose

BSD = license_texts.LICENSE_TEXTS["BSD-3-Clause"]
SAMPLE_NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": "Released under the MIT License.",
}


@pytest.fixture(scope="module")
def known(spark):
    return licenses.compute_license_digests(
        license_texts.build_license_catalogue(spark)
    )


def as_comment(text: str, width: int) -> str:
    return "\r\n".join(
        f" * {line}" for line in textwrap.wrap(text, width, break_long_words=False)
    )


def test_matching_ignores_layout_case_copyright_and_spelling_but_not_word_changes(
    spark, known
):
    british_mit = (
        license_texts.MIT.replace("sublicense", "sub-licence")
        .replace("HOLDERS", "OWNERS")
        .replace('"', "”")
    )
    expected_by_text = {
        f"The MIT Licence\n\n© 2020 Ann Example\n\n{british_mit}": "MIT",
        f"/* Copyright (c) 1999-2004, Example Ltd.\n * All rights reserved.\n{as_comment(BSD, 60)} */": "BSD-3-Clause",
        **{as_comment(BSD.upper(), width): "BSD-3-Clause" for width in range(9, 40)},
        license_texts.APACHE_HEADER.replace("http:", "https:").replace(
            " and\n", " &\n"
        ): "Apache-2.0",
        license_texts.MIT.replace("free of charge", "for a charge"): None,
        f"{license_texts.MIT} Not for commercial use.": None,
    }
    findings = licenses.scan_licenses(
        documents(spark, enumerate(expected_by_text)), known
    )
    assert sorted_rows(findings, "doc_id", "license") == list(
        enumerate(expected_by_text.values())
    )


def test_detects_notices_as_lines_or_paragraphs_but_ignores_inline_mentions(
    spark, known
):
    text = f"{LONG_TEXT}\n\n{license_texts.MPL_HEADER}\n\n{make_prose(1)}\n# SPDX-License-Identifier: ISC\n{make_prose(2)}"
    docs = documents(
        spark, [(1, text), (2, "It was never released under the MIT License.")]
    )
    assert sorted_rows(licenses.scan_licenses(docs, known).drop("digest")) == [
        (1, None, ["ISC", "MPL-2.0"], [(3, 4, "MPL-2.0"), (7, 7, "ISC")]),
        (2, None, [], []),
    ]


def test_sample_findings_match_naive_line_search(spark, sample_folder):
    def normalize(line: str) -> str:
        return re.sub(r"\W", "", line.lower())

    findings = dict(
        rows(queries.license_findings(spark, sample_folder), "doc_id", "licenses")
    )
    for doc_id, text in rows(
        queries.load_table(spark, sample_folder, "documents"), "doc_id", "text"
    ):
        lines = set(map(normalize, text.split("\n")))
        assert findings[doc_id] == [
            name
            for name, notice in SAMPLE_NOTICES.items()
            if normalize(notice) in lines
        ]
    assert sum(map(bool, findings.values())) > 10


def test_custom_license_files_extend_catalogue(spark, tmp_path):
    custom_licenses = {
        "House terms 1.0+": f"{make_prose(1)}\n\n{make_prose(2)}",
        "Other-2.1": make_prose(3),
    }
    for (name, text), suffix in zip(custom_licenses.items(), (".txt", "")):
        (tmp_path / f"{name}{suffix}").write_text(
            f"Copyright (c) <year> <holder>\n\n{text}\n", encoding="utf-8"
        )
    catalogue = license_texts.build_license_catalogue(spark).union(
        license_texts.read_licenses(spark, str(tmp_path))
    )
    docs = documents(
        spark,
        enumerate(as_comment(text, 70) for text in (*custom_licenses.values(), BSD)),
    )
    findings = licenses.scan_licenses(docs, licenses.compute_license_digests(catalogue))
    assert sorted_rows(findings, "doc_id", "license") == list(
        enumerate([*custom_licenses, "BSD-3-Clause"])
    )


def test_handles_edge_case_rows_and_catalogue_without_broadcast(
    spark, odd_docs, no_docs, as_if_large
):
    entries = [
        ("B", make_prose(906)),
        ("A", make_prose(906).upper().replace("SS", "ß")),
        ("Blank", "..."),
        ("Null", None),
    ]
    digests = licenses.compute_license_digests(
        create_lookup_table(
            spark, [*entries, (None, "x")], build_schema(license=TEXT, text=TEXT)
        )
    )
    findings = licenses.scan_licenses(odd_docs, digests).selectExpr(
        "doc_id", "digest IS NULL", "license"
    )
    assert sorted_rows(findings) == [
        *[(doc_id, False, None) for doc_id in (-9, -8, -8)],
        *[(doc_id, False, "A") for doc_id in (-7, -6)],
        *[(doc_id, doc_id > -4, None) for doc_id in range(-5, 0)],
        (None, False, None),
        (None, True, None),
    ]
    assert rows(licenses.scan_licenses(no_docs, digests)) == []
