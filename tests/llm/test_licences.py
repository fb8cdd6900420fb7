import textwrap

from hubbub.llm import queries
from hubbub.llm.licence_texts import TEXTS
from hubbub.llm.licences import scan_licences
from tests.llm.support import (
    DOCUMENTS,
    documents,
    read_input_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, get_data_dir, create_df

CATALOGUE = "licence STRING, text STRING"


def findings(scanned_df):
    return scanned_df.selectExpr("doc_id", "licences.licence", "licences.whole_text")


def test_matches_licences_on_normalized_text(spark):
    commented_mit = "\n".join(
        f" * {line}" for line in textwrap.wrap(TEXTS["MIT"].upper(), 23)
    )
    bsd_variant = (
        TEXTS["BSD-3-Clause"]
        .replace("copyright holder", "Copyright\nOwner")
        .replace("1. ", "* ")
    )
    cases = {
        **{text: ([licence], [True]) for licence, text in TEXTS.items()},
        f"/*\r\n * Copyright (c) 2019 A. Nobody\r\n * All rights reserved.\n{commented_mit}\n */": (
            ["MIT"],
            [True],
        ),
        "The MIT Licence\n\n© 2020 Someone\n"
        + TEXTS["MIT"].replace("sublicense", "sub-licence"): (["MIT"], [True]),
        bsd_variant.replace("2. ", "(b) ").replace(" and use", " & use"): (
            ["BSD-3-Clause"],
            [True],
        ),
        TEXTS["Apache-2.0"].replace("http:", "https:")
        + "\nimport os\n": (["Apache-2.0"], [False]),
        TEXTS["MIT"].replace("free of charge", "for a fee"): ([], []),
        TEXTS["MIT"] + "The Software shall not be used at sea.": ([], []),
        "Not released under the MIT License.": ([], []),
        "x = 1\n// SPDX-License-Identifier: MPL-2.0\nLicensed under GPLv3": (
            ["GPL-3.0-only", "MPL-2.0"],
            [False] * 2,
        ),
        generate_text(100_000, 1)
        + "\nLicensed under CC BY-SA 4.0.": (["CC-BY-SA-4.0"], [False]),
    }
    expected = [(doc_id, *matches) for doc_id, matches in enumerate(cases.values())]
    assert_rows_equal(findings(scan_licences(documents(spark, cases))), expected)


def test_handles_edge_case_rows_and_catalogue_entries(spark, either_size):
    entries = [
        ("B", "Use it."),
        ("A", "use it"),
        ("A", "use it"),
        ("blank", "..."),
        ("none", None),
        (None, "other"),
    ]
    rows = [
        (1, "USE IT"),
        (1, "USE IT"),
        (1, "other"),
        (None, "Use\nit"),
        (None, None),
        (2, ""),
        (3, "!\n\n"),
    ]
    both_match = (["A", "B"], [True, True])
    no_match = ([], [])
    docs_df = with_clashing_columns(create_df(spark, rows, DOCUMENTS))
    catalogue_df = create_df(spark, entries, CATALOGUE)
    expected = [
        (1, *both_match),
        (1, *both_match),
        (1, *no_match),
        (None, *both_match),
        (None, *no_match),
        (2, *no_match),
        (3, *no_match),
    ]
    assert_rows_equal(findings(scan_licences(docs_df, catalogue_df)), expected)
    assert_rows_equal(scan_licences(docs_df.limit(0), catalogue_df.limit(0)), [])


def test_detects_licence_notices_in_corpus(spark):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "Released under the MIT License.": "MIT",
    }
    expected = [
        (
            doc_id,
            ",".join(
                licence
                for notice, licence in notices.items()
                if notice in text.split("\n")
            ),
        )
        for doc_id, text in read_input_rows("documents", "doc_id", "text")
    ]
    assert any(licences for _, licences in expected)
    assert_rows_equal(
        queries.document_licences(spark, get_data_dir("sf0.01")).select(
            "doc_id", "licences"
        ),
        expected,
    )
