"""Tests for the licence scanner on held-out licence statements."""

import pytest

from sokolens.llm.documents import read_documents
from sokolens.llm.expressions import create_local_table
from sokolens.llm.license_scan import LicenseScanner
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    get_executed_plan,
    prose,
)

HELD_OUT_EXAMPLES = {
    "Our toolkit comes with an MIT licence.": "MIT",
    "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this software and "
    'associated documentation\n# files (the "Software"), to deal in the Software without restriction': "MIT",
    "We publish all code subject to the APACHE LICENSE 2.0!": "Apache",
    " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted "
    "provided that these conditions are met:": "BSD",
    "You may share this under version 2 of the GNU General Public License.": "GPL",
    "The plugin falls under the GNU Lesser General Public License.": "LGPL",
    "Servers must respect the GNU Affero General Public License.": "AGPL",
    "These files are covered by the Mozilla Public License.": "MPL",
    "Photos by our staff, CC BY-SA 4.0.": "CC-BY-SA",
    "Shared as CC BY-NC 2.5 by its maker.": "CC-BY-NC",
    "Figures may be reused under CC BY 4.0.": "CC-BY",
    "(c) 2021 Example Press. ALL RIGHTS RESERVED.": "proprietary",
}
NO_KNOWN_LICENCE = [
    "Her fishing license expired in May, and the public office was closed.",
    "He studied at MIT and now writes software for a foundation.",
    "Wir fahren mit dem Zug.",
    "The Apache helicopter landed at version control headquarters.",
    "Licensed under the Example Company Terms, version 9.",
    "Tables are reserved for guests, who have all the usual rights.",
]


@pytest.fixture(scope="module")
def scanner(spark) -> LicenseScanner:
    return LicenseScanner.standard(spark)


def test_classifies_held_out_examples_without_false_positives(spark, scanner):
    texts = [
        f"{prose(1, 30)}.\n{text}\n\n{prose(2, 30)}"
        for text in [*HELD_OUT_EXAMPLES, *NO_KNOWN_LICENCE]
    ]
    matches = scanner.scan(make_documents_df(spark, enumerate(texts))).select(
        "doc_id", "paragraph_number", "family", "confirmed"
    )
    assert_same_rows(
        matches,
        [
            (doc_id, 1, family, True)
            for doc_id, family in enumerate(HELD_OUT_EXAMPLES.values())
        ],
    )
    assert scanner.held_out_accuracy > 0.95


def test_unknown_probability_separates_known_licences_from_other_text(spark, scanner):
    rows = scanner.classify(
        make_documents_df(spark, enumerate([*HELD_OUT_EXAMPLES, *NO_KNOWN_LICENCE]))
    ).collect()
    errors = [
        (row.unknown_probability - (row.doc_id >= len(HELD_OUT_EXAMPLES))) ** 2
        for row in rows
    ]
    assert (
        len(errors) == len(HELD_OUT_EXAMPLES) + len(NO_KNOWN_LICENCE)
        and sum(errors) / len(errors) < 0.05
    )


def test_prediction_without_matching_template_is_not_confirmed(spark, scanner):
    (row,) = scanner.scan(
        make_documents_df(spark, [(1, "Licensed under the GNU Affero terms.")])
    ).collect()
    assert (row.family, row.confirmed) == ("AGPL", False) and 0 < row.similarity < 0.75


def test_detects_all_sample_licences_without_python_udfs_or_shuffle(
    spark, scanner, corpus_dir, corpus_texts
):
    phrases = {
        "MIT License": "MIT",
        "Apache License": "Apache",
        "General Public": "GPL",
        "CC BY-NC": "CC-BY-NC",
    }
    phrases["rights reserved"] = "proprietary"
    texts = [(doc_id, text) for doc_id, text in corpus_texts.items() if text]
    expected = {
        (doc_id, family)
        for doc_id, text in texts
        for phrase, family in phrases.items()
        if phrase in text
    }
    matches = scanner.scan(read_documents(spark, corpus_dir))
    assert "Python" not in get_executed_plan(
        matches
    ) and "Exchange" not in get_executed_plan(matches)
    assert {
        (row.doc_id, row.family if row.confirmed else None) for row in matches.collect()
    } == expected


def test_scans_edge_case_documents_without_truncation(spark, scanner):
    notice = "Released under the MIT License."
    rows = [(1, f"{LONG_TEXT}.\n{notice}"), (None, notice), (2, notice), (2, notice)]
    matches = scanner.scan(make_documents_df(spark, EDGE_CASE_DOCUMENTS + rows)).select(
        "doc_id", "paragraph", "family"
    )
    assert_same_rows(matches, [(doc_id, notice, "MIT") for doc_id, _ in rows])
    assert scanner.scan(make_documents_df(spark, [])).collect() == []


def test_fit_requires_unknown_class_examples(spark):
    labelled = create_local_table(
        spark, [("MIT License", "MIT"), (None, None)], "paragraph string, family string"
    )
    with pytest.raises(ValueError, match="unknown"):
        LicenseScanner.fit(labelled)
