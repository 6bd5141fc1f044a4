import pytest

from clickodds.llm.licenses import scan_licenses
from clickodds.llm.queries import document_licenses
from clickodds.sources.tables import read_table
from tests.llm.samples import EDGE_CASE_TEXTS, with_edge_cases, make_documents, prose
from tests.support import data_dir, physical_plan, rows

# Synthetic notices and hard negatives, worded differently from the classifier's training data.
HELD_OUT = {
    "Our code is offered to everyone under the MIT licence.": "MIT",
    "// Permission is hereby granted, free of charge, to any person obtaining\n// a copy of this "
    'software and associated documentation files (the\n// "Software"), '
    "to deal in the Software.": "MIT",
    "The toolkit ships under the Apache License Version 2.0, see LICENSE.": "Apache",
    "You may share it according to the GNU General Public License.": "GPL",
    "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL",
    "The library is covered by the GNU Lesser General Public License, version 2.1.": "LGPL",
    "Our server is made available under the GNU Affero General Public License.": "AGPL",
    "Everything here is provided under a BSD 3-Clause license.": "BSD",
    "Photo by a reader, shared under CC BY-SA 3.0.": "CC-BY-SA",
    "Figures may be reused under CC BY-NC-ND 4.0 only.": "CC-BY-NC",
    "Open access article under the CC BY license.": "CC-BY",
    "© 2031 Example Press. All Rights Reserved.": "proprietary",
    "These files are dedicated to the public domain.": "public-domain",
    "Licensed under the Example Community License.": "unknown",
    "This work is licensed under the Sample Research License, version 1.1.": "unknown",
    "My uncle lost his fishing license last summer.": "none",
    "The general public may use the park under the usual conditions.": "none",
    "Researchers at MIT released a new version of the program.": "none",
    "All seats were reserved for the talk on civil rights.": "none",
}


@pytest.fixture(scope="module")
def scanned(spark):
    texts = [f"{prose(30, 1)}.\n{notice}\n\n{prose(30, 2)}." for notice in HELD_OUT]
    multi_license_text = "Released under the MIT License.\nIt is good.\r\nImages: licensed under CC BY-SA 4.0."
    docs = make_documents(
        spark,
        [
            *texts,
            multi_license_text,
            f"{prose(50_000, 1)} all rights reserved",
            *EDGE_CASE_TEXTS,
        ],
    )
    return scan_licenses(
        with_edge_cases(docs.union(docs.where(f"doc_id = {len(texts)}")))
    )


def test_classifies_held_out_notices_by_license_family(scanned):
    actual = [name for _, name in rows(scanned, "doc_id", "license")]
    assert dict(zip(HELD_OUT, actual)) == HELD_OUT


def test_scan_handles_multiple_notices_duplicate_rows_and_edge_cases(scanned):
    actual = rows(scanned, "doc_id", "licenses", "n_notices", "similarity")[
        len(HELD_OUT) :
    ]
    assert [row[1:] for row in actual] == [
        *[(["CC-BY-SA", "MIT"], 2, 1.0)] * 2,
        (["proprietary"], 1, 1.0),
        *[([], 0, None)] * len(EDGE_CASE_TEXTS),
    ]


def test_scan_plan_has_no_python_operators(scanned):
    assert not any(
        name in physical_plan(scanned) for name in ("Python", "Arrow", "Pandas", "RDD")
    )


def test_scan_handles_empty_input(spark):
    assert rows(scan_licenses(make_documents(spark, []))) == []


def test_license_query_matches_documents_that_mention_a_license(spark):
    docs = read_table(spark, data_dir("sf0.01"), "documents")
    licensed_df = document_licenses(spark, data_dir("sf0.01")).where(
        "license NOT IN ('none', 'unknown')"
    )
    assert rows(licensed_df, "doc_id") == rows(
        docs.where("text RLIKE '(?i)license|rights'"), "doc_id"
    )
