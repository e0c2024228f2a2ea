"""Tests for license detection on hand-written notices, and for license name counts against reference SQL."""

import pyarrow as pa
import pytest

from ratewright.definitions import build_report_sql
from ratewright.llm.licenses import LicenseIndex, scan_licenses
from ratewright.llm.queries import license_scan
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import make_documents

INDEX = LicenseIndex()
LICENSE_GRANT_TEMPLATE = (
    "Permission is hereby granted, free of charge, to {} obtaining a copy of this software and associated\n"
    ' * documentation files (the "Software"), to deal in the Software {}'
)


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Released under the MIT-LICENSE.", ["mit"]),
        ("submit license, mit licenses, éapache license, license mit", []),
        ("Licensed under the Apache License, Version 2.0.", ["apache-2.0", "apache"]),
        ("the GNU Lesser General Public License", ["lgpl", "gpl"]),
        ("the GNU General Public License, version 3", ["gpl-3.0", "gpl"]),
        ("Licensed under CC BY-NC 4.0.", ["cc-by-nc"]),
        (LICENSE_GRANT_TEMPLATE.format("any person", "without restriction"), ["mit"]),
        (
            LICENSE_GRANT_TEMPLATE.format(
                "any person or other legal body", "without restriction"
            ),
            ["mit"],
        ),
        (LICENSE_GRANT_TEMPLATE.format("any person", "for research only"), []),
    ],
)
def test_scan_returns_expected_labels(text, labels):
    assert [match.label for match in INDEX.scan(pa.array([text]))[1][0]] == labels


def test_reworded_notice_scores_lower_than_exact_match():
    texts = [
        LICENSE_GRANT_TEMPLATE.format(licensee, "without restriction")
        for licensee in ("any person", "anyone")
    ]
    exact, reworded = INDEX.scan(pa.array(texts))[1]
    assert exact[0].score == 1 and 0.75 < reworded[0].score < 1


def test_rejects_template_without_key_phrase():
    with pytest.raises(ValueError):
        LicenseIndex(notices=[("own", "no brackets here")])


def test_handles_edge_cases_and_does_not_match_across_documents(spark):
    rows = [
        (1, "the MIT"),
        (2, "License"),
        (3, None),
        (None, ""),
        (5, "x " * 600_000 + "mit license"),
        (2, "License"),
    ]
    scanned_df = scan_licenses(make_documents(spark, rows)).select(
        "doc_id", "n_words", "matches.start"
    )
    actual = list(map(tuple, scanned_df.collect()))
    assert actual == [
        (1, 2, []),
        (2, 1, []),
        (3, 0, []),
        (None, 0, []),
        (5, 600_002, [600_000]),
        (2, 1, []),
    ]
    assert scan_licenses(make_documents(spark, [])).isEmpty()


def test_license_names_match_reference_sql(spark, medium_folder):
    scanned_df = license_scan(spark, medium_folder)
    assert_same_rows(
        scanned_df.drop("labels", "score"),
        run_sql(build_report_sql("license_names"), medium_folder),
    )
    assert scanned_df.filter(
        "size(array_except(split(base_labels, ','), split(concat(',', labels), ','))) > 0"
    ).isEmpty()
