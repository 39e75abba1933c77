"""Tests for license notice detection on synthetic texts."""

from __future__ import annotations

import textwrap

import pytest

from gapledger.llm.jobs import license_notices
from gapledger.llm.license_templates import TEMPLATES, Template
from gapledger.llm.licenses import LicenseScanner, scan_licenses
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    generate_prose,
    with_edge_case_rows,
)

MIT_GRANT = max(
    (template.text for template in TEMPLATES if template.license == "MIT"), key=len
)


def scan_license_notices(
    spark, texts: list[str], scanner: LicenseScanner | None = None
) -> list[list]:
    scanned_df = scan_licenses(make_documents_df(spark, enumerate(texts)), scanner)
    return [row.notices for row in scanned_df.orderBy("doc_id").collect()]


def test_detects_every_template_in_embedded_comment(spark):
    def format_as_comment(text: str) -> str:
        return textwrap.indent(textwrap.fill(text.upper(), 50), " * ")

    texts = [
        f"{generate_prose(seed, 300)}\n{format_as_comment(t.text)}\n{generate_prose(-seed, 300)}"
        for seed, t in enumerate(TEMPLATES)
    ]
    actual = [
        [(notice.license, notice.similarity) for notice in notices]
        for notices in scan_license_notices(spark, texts)
    ]
    assert actual == [[(template.license, 1.0)] for template in TEMPLATES]


def test_reports_minor_wording_differences(spark):
    [[notice]] = scan_license_notices(
        spark, [MIT_GRANT.replace("any person", "anyone").replace("merge, ", "")]
    )
    assert (notice.license, notice.differences) == (
        "MIT",
        ["-any", "-person", "-merge", "+anyone"],
    )
    assert notice.bytes_saved > 100


def test_rejects_matches_with_substantive_differences(spark):
    texts = [
        MIT_GRANT.replace("is hereby granted", "is not granted"),
        "Licensed under the GNU General Public License, version 4.",
        "Licensed under CC BY-NC 2.5.",
        "This is not released under the MIT License.",
        "A driving license is needed, and copyright is old.",
        generate_prose(1, 500),
    ]
    assert scan_license_notices(spark, texts) == [[]] * len(texts)


def test_distinguishes_lgpl_from_gpl(spark):
    notice_template = (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU {} "
        "Public License as published by the Free Software Foundation; either version {} of the License, or (at "
        "your option) any later version."
    )
    texts = [
        notice_template.format(*variant)
        for variant in (("General", 2), ("Library General", 2), ("Library General", 3))
    ]
    texts.append(
        "GNU LESSER GENERAL PUBLIC LICENSE\n      Version 3, 29 June 2007\n\n"
        + generate_prose(1, 100)
    )
    actual = [
        [notice.license for notice in notices]
        for notices in scan_license_notices(spark, texts)
    ]
    assert actual == [["GPL-2.0-or-later"], ["LGPL-2.0-or-later"], [], ["LGPL-3.0"]]


def test_detects_full_license_from_template_directory_and_reports_edits(
    spark, tmp_path
):
    license_text = (
        f"House licence. {generate_prose(1, 3000)} yearly {generate_prose(2, 3000)}"
    )
    (tmp_path / "House-1.0.txt").write_text(license_text, encoding="utf-8")
    texts = [
        f"{generate_prose(3, 9000)}\n{license_text.replace('yearly', 'monthly')}\n{generate_prose(4, 9000)}",
        license_text[: len(license_text) // 2],
    ]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = (
        license_notices(spark, str(tmp_path), templates=str(tmp_path))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.licenses, row.differences) for row in actual] == [
        ("House-1.0", "-yearly +monthly"),
        ("", ""),
    ]


def test_reports_offsets_of_all_notices_in_long_text(spark):
    text = (
        f"😀 All rights reserved. Under CC BY-NC-SA 4.0.\n{generate_prose(1, 100_000)}\n"
        + "Under the MIT licence.\n" * 200
    )
    [notices] = scan_license_notices(spark, [text])
    assert [
        (notice.license, text[notice.start : notice.end]) for notice in notices
    ] == [
        ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
        ("CC-BY-NC-SA-4.0", "Under CC BY-NC-SA 4.0"),
        *[("MIT", "Under the MIT licence")] * 200,
    ]


def test_custom_templates_require_cue_word(spark):
    custom_templates = [Template("House", "For use inside the company only")]
    with pytest.raises(ValueError, match="no cue"):
        LicenseScanner(custom_templates)
    [[notice]] = scan_license_notices(
        spark,
        ["Draft. For use inside the company only."],
        LicenseScanner(custom_templates, ["company"]),
    )
    assert notice.license == "House"


def test_returns_one_result_per_row_for_edge_cases(spark):
    rows = with_edge_case_rows(["All rights reserved."])
    actual = [
        (row.doc_id, len(row.notices))
        for row in scan_licenses(make_documents_df(spark, rows)).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, int(not doc_id)) for doc_id, _ in rows
    )
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()
