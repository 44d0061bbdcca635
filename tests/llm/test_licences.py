"""Test that licence detection ignores formatting but requires a match on the full template text."""

import textwrap
from collections import Counter

from mendwatch.llm.licence_texts import (
    APACHE_HEADER,
    BSD_2,
    BSD_3,
    MIT,
    LicenceTemplate,
    generate_licence_templates,
)
from mendwatch.llm.licences import licence_report, scan_licences
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    make_documents,
    generate_text,
    read_rows,
)

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def test_matching_ignores_layout_spelling_and_copyright_lines_but_not_changed_words(
    spark,
):
    commented_apache = "\n".join(
        f" * {line}"
        for line in textwrap.wrap(APACHE_HEADER.replace("License", "Licence"), 76)
    )
    bulleted_bsd = (
        BSD_3.replace("1. ", "* ")
        .replace("2. ", "(b) ")
        .replace("COPYRIGHT HOLDER OR", "COPYRIGHT\nOWNER OR")
    )
    cases = {
        f"The MIT License (MIT)\r\n\r\nCopyright (c) 2020 Made Up Ltd.\r\n\r\n{MIT.upper()}\n": [
            ("MIT", "text")
        ],
        f"© Made Up Ltd.\n{BSD_2}": [("BSD-2-Clause", "text")],
        f"Copyright 1999 A. Nobody. All rights reserved.\n\n{bulleted_bsd}": [
            ("BSD-3-Clause", "text"),
            (ALL_RIGHTS_RESERVED, "line"),
        ],
        f"/*\n * Copyright 2021 Nobody\n{commented_apache}\n */\nint main;": [
            ("Apache-2.0", "paragraph")
        ],
        f"{generate_text(30, 1)}\nDistributed under the terms of the GNU GPL v3\n{generate_text(30, 2)}": [
            ("GPL-3.0", "line")
        ],
        "# SPDX-License-Identifier: MPL-2.0\nimport this": [("MPL-2.0", "line")],
        f"Copyright Made Up Ltd. and contributors\n\n{MIT}": [("MIT", "text")],
        f"/*\n * Copyright The Made Up Authors\n *\n{commented_apache}\n */": [
            ("Apache-2.0", "text")
        ],
        MIT.replace("above copyright", "above\ncopyright"): [("MIT", "text")],
        f"Copyright holders forbid any sale.\n\n{MIT}": [],
        MIT.replace("free of charge", "for a fee"): [],
        "It is not licensed under the MIT License.": [],
        "Licensed under CC BY-NC 5.0.": [],
    }
    results = sorted(
        scan_licences(create_corpus_df(spark, make_documents(list(cases)))).collect()
    )
    assert [row.evidence for row in results] == list(cases.values())


def test_each_template_matches_only_its_own_licence(spark):
    templates = list(generate_licence_templates())
    results = sorted(
        scan_licences(
            create_corpus_df(
                spark, make_documents([template.text for template in templates])
            )
        ).collect()
    )
    assert [(row.licences, row.terms) for row in results] == [
        ([template.licence], template.terms) for template in templates
    ]


def test_uses_custom_templates_and_reports_strictest_terms(spark):
    templates = [
        LicenceTemplate("Open", "permissive", "Do as you like."),
        LicenceTemplate("Closed", "restricted", "Hands off!"),
    ]
    docs_df = create_corpus_df(
        spark, make_documents(["do as you like\nHANDS OFF\nAll rights reserved"])
    )
    (row,) = scan_licences(docs_df, templates).collect()
    assert (row.licences, row.terms) == (["Closed", "Open"], "restricted")


def test_detects_licences_in_sample_data(spark, sample_dir):
    licence_by_keyword = {
        "Apache": "Apache-2.0",
        "BY-NC": "CC-BY-NC-4.0",
        "GNU G": "GPL-3.0",
        "rights": ALL_RIGHTS_RESERVED,
        "MIT Li": "MIT",
    }
    expected = {
        row["doc_id"]: ",".join(
            licence
            for keyword, licence in licence_by_keyword.items()
            if keyword in row["text"]
        )
        for row in read_rows(sample_dir)
    }
    actual = {
        row.doc_id: row.licences for row in licence_report(spark, sample_dir).collect()
    }
    assert actual.keys() == expected.keys() and all(
        actual[doc_id] in ("", expected[doc_id]) for doc_id in actual
    )
    # Allow some misses, since a near-duplicate may have a word changed in its licence notice.
    assert (
        sum(map(bool, actual.values())) >= 0.9 * sum(map(bool, expected.values())) > 0
    )


def test_returns_one_result_per_edge_case_row(odd_docs):
    results = scan_licences(odd_docs).collect()
    assert Counter((row.doc_id, row.terms) for row in results) == Counter(
        (row["doc_id"], None) for row in EDGE_CASE_ROWS
    )


def test_handles_empty_input(no_docs):
    assert scan_licences(no_docs).collect() == []
