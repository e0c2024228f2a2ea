"""Tests for containment search, checked against a brute-force comparison of all item-document pairs."""

import re

from ratewright.llm.decontamination import (
    contamination_report,
    find_benchmark_items,
    remove_contaminated,
)
from tests.llm.corpora import make_documents, mutate_text, make_random_text, windows


def make_benchmark_items(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string").selectExpr(
        "*", "1 AS doc_id", "2 AS words"
    )


def shingles(text, width=5):
    return windows(re.findall(r"[^\W_]+", (text or "").lower()), width)


def test_containment_search_matches_brute_force(spark, as_if_large):
    prefix = "which of the following is the best answer"
    questions = [f"{prefix} {make_random_text(n, 30)}" for n in range(20, 24)]
    items = list(
        enumerate([make_random_text(n, 5 + 7 * n) for n in range(12)] + questions)
    )
    texts = [
        f"{make_random_text(99, 300)}\n{mutate_text(text, n, n)} {make_random_text(98, 9)}"
        for _, text in items
        for n in range(4)
    ]
    texts += [
        f"{make_random_text(97, 50_000)} {items[1][1].upper().replace(' ', ', ')}"
    ]
    texts += [prefix, "two words", "in two words", None, ""]
    texts += [" ".join(items[9][1].split()[:20] * 9)]
    items += [
        (50, items[2][1]),
        items[3],
        (None, items[4][1]),
        (51, None),
        (52, ""),
        (53, "?!"),
        (54, "Two words"),
    ]

    shingles_by_doc = [
        {shingle for width in range(1, 6) for shingle in shingles(text, width)}
        for text in texts
    ]
    expected = {
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for item_id, item_shingles in (
            (item_id, shingles(text)) for item_id, text in items
        )
        for doc_id, doc_shingles in enumerate(shingles_by_doc)
        if item_shingles
        and 5 * len(item_shingles & doc_shingles) >= 4 * len(item_shingles)
    }
    actual = find_benchmark_items(
        make_documents(spark, enumerate(texts)), make_benchmark_items(spark, items)
    ).collect()
    assert len(actual) == len(expected) and set(map(tuple, actual)) == expected
    assert (64, 1, 1.0) in expected and any(
        containment < 0.85 for *_, containment in expected
    )


def test_finds_items_shorter_than_shingle_width_in_longer_documents(spark):
    # These questions are synthetic test data.
    items = [
        "Quorv?",
        "define zult",
        "who built Tarsk",
        "why is wyx blue",
        "天空很蓝，这是为什么？",
        make_random_text(1, 20),
    ]
    prefix = make_random_text(2, 30)
    suffix = make_random_text(3, 30)
    texts = [
        text
        for item in items
        for text in (
            f"{item} {suffix}",
            f"{prefix} {item} {suffix}",
            f"{prefix} {item}",
        )
    ]
    expected = [(doc_id, doc_id // 3, 1.0) for doc_id in range(len(texts))]
    texts += [
        "quorvs zult define who really built Tarsk",
        f"{prefix} why is wyx",
        "who built",
    ]
    actual = find_benchmark_items(
        make_documents(spark, enumerate(texts)),
        make_benchmark_items(spark, enumerate(items)),
    ).collect()
    assert sorted(map(tuple, actual)) == expected


def test_checks_contamination_per_row_with_duplicate_or_null_ids(spark):
    item = make_random_text(1, 20)
    leaked_text = f"{make_random_text(2, 50)} {item}"
    docs_df = make_documents(
        spark,
        [
            (1, leaked_text),
            (1, leaked_text),
            (1, "clean"),
            (None, leaked_text),
            (None, "clean"),
            (2, None),
        ],
    )
    benchmark_df = make_benchmark_items(spark, [(7, item), (8, item)])
    report_rows = sorted(
        row[1:] for row in contamination_report(docs_df, benchmark_df).collect()
    )
    assert report_rows == [(False, 0, 0)] * 3 + [(True, 1, 1)] * 3
    clean_df = remove_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert {(row.doc_id, row.text) for row in clean_df.collect()} == {
        (1, "clean"),
        (None, "clean"),
        (2, None),
    }


def test_empty_benchmark_removes_no_documents(spark):
    assert (
        remove_contaminated(
            make_documents(spark, [(1, "text"), (2, "")]),
            make_benchmark_items(spark, []),
        ).count()
        == 2
    )
