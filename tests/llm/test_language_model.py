"""Tests for language model scores against a reference PPM coder and unigram counts."""

import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ratewright.definitions import build_report_sql
from ratewright.llm.documents import in_fold
from ratewright.llm.language_model import score_documents
from ratewright.llm.queries import language_model_scores
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import make_documents, tokenize_lowercase, make_random_text


def context_symbol_pairs(text, order):
    """Return a (context, symbol) pair for each byte of the text and for the end-of-text marker."""
    data = b"\xff" * order + (text or "").encode().lower() + b"\xff"
    return [(data[i - order : i], data[i]) for i in range(order, len(data))]


def ppm_probability(trie, context, symbol):
    probability, excluded = 1.0, set()
    for start in range(len(context) + 1):
        counts = {
            byte: count
            for byte, count in trie[context[start:]].items()
            if byte not in excluded
        }
        total = sum(counts.values()) + len(counts)
        if symbol in counts:
            return probability * counts[symbol] / total
        probability *= len(counts) / total if counts else 1
        excluded |= set(counts)
    return probability / (256 - len(excluded))


@pytest.mark.parametrize(("order", "broadcast_entries"), [(4, 300), (1, 0)])
def test_scores_match_sequential_ppm_coder(spark, order, broadcast_entries):
    rows = [(n, make_random_text(n % 20, n)) for n in range(40)]
    rows += [
        (n, text)
        for n in range(40, 55)
        for text in (None, "", f"Zebra\t{chr(0x4E00 + n)} É\n", "ab " * 400)
    ]
    rows += [(None, "no id"), rows[5]]

    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2

    trie = defaultdict(Counter)
    word_counts = Counter()
    for text in (text for doc_id, text in rows if not is_held_out(doc_id)):
        word_counts.update([*tokenize_lowercase(text), None])
        for context, symbol in context_symbol_pairs(text, order):
            for start in range(order + 1):
                trie[context[start:]][symbol] += 1
    assert sum(
        ppm_probability(trie, b"b ab"[-order:], symbol) for symbol in range(256)
    ) == pytest.approx(1)

    expected = []
    for doc_id, text in rows:
        tokens = [*tokenize_lowercase(text), None]
        counts = (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in word_counts for token in tokens),
            word_counts.total(),
        )
        unigram_score = sum(
            math.log10(
                (word_counts[token] + 1) / (word_counts.total() + len(word_counts) + 1)
            )
            for token in tokens
        )
        expected.append(
            (
                *counts,
                unigram_score,
                sum(
                    math.log10(ppm_probability(trie, *pair))
                    for pair in context_symbol_pairs(text, order)
                ),
            )
        )

    actual = score_documents(
        make_documents(spark, rows), in_fold(2, 7), order, broadcast_entries
    ).collect()
    assert any(row.held_out and row.n_known < row.n_tokens for row in actual)
    sorted_tables = (
        sorted(map(tuple, table), key=lambda row: repr(row[:5]))
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_tables, strict=True):
        assert actual_row[:5] == expected_row[:5] and actual_row[5:] == pytest.approx(
            expected_row[5:], rel=1e-9
        )


def test_byte_distribution_is_uniform_without_training_rows(spark):
    (row,) = score_documents(
        make_documents(spark, [(1, "ab" * 1_000_000)]), F.lit(True), order=2
    ).collect()
    assert row[2:6] == (2, 0, 0, 0.0) and row.score == pytest.approx(
        -2_000_001 * math.log10(256)
    )


def test_unigram_baseline_matches_reference_sql(spark, small_folder):
    expected = run_sql(build_report_sql("unigram_scores"), small_folder)
    assert_same_rows(language_model_scores(spark, small_folder).drop("score"), expected)


def test_empty_input_returns_no_rows(spark):
    assert score_documents(make_documents(spark, []), F.lit(False), order=1).isEmpty()
