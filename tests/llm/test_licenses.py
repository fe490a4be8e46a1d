"""Tests for license detection. The copyright holders are fictional."""

from __future__ import annotations

import textwrap

from landfall.llm import jobs
from landfall.llm.licenses.catalog import (
    iter_short_license_texts,
    iter_long_license_texts,
)
from landfall.llm.licenses.scan import scan_licenses
from landfall.sources.local import local_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, digest, documents, random_text
from tests.support.plans import get_query_plan
from tests.support.tables import assert_same_rows, named_rows

LICENSE_TEXTS = dict(reversed(list(iter_short_license_texts())))


def test_matching_ignores_formatting_but_rejects_changed_wording(spark):
    mit = LICENSE_TEXTS["MIT"]
    bsd = LICENSE_TEXTS["BSD-3-Clause"]
    rewrapped_mpl = textwrap.fill(LICENSE_TEXTS["MPL-2.0"], 30)
    bsd_variant = textwrap.fill(bsd.upper().replace("HOLDER", "OWNER"), 25)
    heading = "The MIT Licence\r\n\r\nCopyright (c) 2025 Nobody\r\n"
    cases = [
        *(
            (text, license_id, [license_id], 0)
            for license_id, text in LICENSE_TEXTS.items()
        ),
        (heading + mit.replace("sublicense", "sub-licence"), "MIT", ["MIT"], 1),
        (
            textwrap.indent(f"© Nobody\nAll rights reserved.\n{bsd_variant}", " * "),
            "BSD-3-Clause",
            ["BSD-3-Clause"],
            2,
        ),
        (mit.replace(" and ", " & ").replace('"', "”"), "MIT", ["MIT"], 0),
        (mit.replace("free of charge", "for a fee"), None, [], 0),
        (mit + "Not for military use.", None, [], 0),
        (
            f"{random_text(1, 40_000)}\n\n{rewrapped_mpl}\n\nx\n// SPDX-License-Identifier: ISC",
            None,
            ["ISC", "MPL-2.0"],
            0,
        ),
        (
            "text\nLicenced under CC-BY-SA-4.0\nNot licensed under the MIT License.",
            None,
            ["CC-BY-SA-4.0"],
            0,
        ),
        *((text, None, [], 0) for text in EDGE_CASE_TEXTS),
    ]
    scanned_df = scan_licenses(
        documents(spark, [(i, case[0]) for i, case in enumerate(cases)])
    )
    assert "Python" not in get_query_plan(scanned_df)
    actual_df = scanned_df.select(
        "doc_id", "license_id", "licenses", "n_copyright_lines"
    )
    assert_same_rows(actual_df, [(i, *case[1:]) for i, case in enumerate(cases)])


def test_detects_multi_paragraph_licenses_embedded_in_text(spark):
    # The surrounding text and the modified license are synthetic.
    mit, header = LICENSE_TEXTS["MIT"], textwrap.indent(
        LICENSE_TEXTS["Apache-2.0"], "# ", lambda line: True
    )
    cases = [
        *(
            (f"{random_text(1, 30)}\n\n{text}\n\n{random_text(2, 30)}", [license_id])
            for license_id, text in LICENSE_TEXTS.items()
        ),
        (f"{header}\nimport os\n\n{mit}\n{mit}", ["Apache-2.0", "MIT"]),
        (mit.replace(", ", ",\n\n") + "\nimport os", ["MIT"]),
        (mit.replace("shall be included", "need not be included") + "\nimport os", []),
    ]
    scanned_df = scan_licenses(
        documents(spark, [(i, text) for i, (text, _) in enumerate(cases)])
    )
    expected = [(i, None, license_ids) for i, (_, license_ids) in enumerate(cases)]
    assert_same_rows(scanned_df.select("doc_id", "license_id", "licenses"), expected)


def test_detects_full_text_of_long_licenses(spark):
    texts = dict(reversed(list(iter_long_license_texts())))
    cases = [
        (texts[license_id], license_id, [license_id])
        for license_id in ("Apache-2.0", "GPL-2.0-only", "LGPL-3.0-only", "MPL-2.0")
    ]
    cases += [
        (texts["GPL-3.0-only"], "GPL-3.0-only", ["GPL-3.0-only", "GPL-3.0-or-later"]),
        (texts["Apache-2.0"].partition("APPENDIX:")[0], "Apache-2.0", ["Apache-2.0"]),
        (
            f"{random_text(1, 30)}\n\n{texts['LGPL-2.1-only']}\n\n{texts['CC0-1.0']}",
            None,
            ["CC0-1.0", "LGPL-2.1-only"],
        ),
    ]
    scanned_df = scan_licenses(
        documents(spark, [(i, case[0]) for i, case in enumerate(cases)])
    )
    actual_df = scanned_df.select("doc_id", "license_id", "licenses")
    assert_same_rows(actual_df, [(i, *case[1:]) for i, case in enumerate(cases)])


def test_custom_catalog_handles_ties_nulls_and_duplicate_rows(spark):
    catalog = [
        ("B", "Do as you like."),
        ("A", "DO AS YOU LIKE"),
        ("blank", " !"),
        ("none", None),
        (None, "x"),
    ]
    catalog = local_rows(spark, catalog, "license_id string, text string")
    rows = [(1, "do as\nyou like"), (1, "do as\nyou like"), (None, "x"), (2, None)]
    expected = [
        (1, digest("doasyoulike"), "A", ["A"], 0),
        (None, digest("x"), None, [], 0),
    ]
    expected.append((2, digest(""), None, [], 0))
    assert_same_rows(scan_licenses(documents(spark, rows), catalog), expected)
    assert scan_licenses(documents(spark, []), catalog).count() == 0


def test_detects_sample_notices_without_false_positives(spark, sample):
    has_license = {
        row.doc_id: bool(row.licenses)
        for row in named_rows(jobs.license_matches(spark, str(sample.folder)))
    }
    assert has_license == {
        doc.doc_id: "license" in (doc.text or "").lower()
        for doc in sample.rows("documents")
    }
