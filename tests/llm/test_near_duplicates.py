"""Tests for the parity-sketch similarity join against a brute-force pairwise comparison."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewright.llm.near_duplicates import (
    SimilarityConfig,
    folded_sketch,
    find_near_duplicate_groups,
    sketch_segments,
    remove_near_duplicates,
)
from tests.llm.corpora import (
    components,
    make_documents,
    mutate_text,
    tokenize_lowercase,
    make_random_text,
    windows,
)


def test_groups_match_brute_force_comparison(spark):
    base_text = make_random_text(1, 140)
    boilerplate = make_random_text(2, 60)
    long_text = make_random_text(3, 40_000)
    texts = [mutate_text(base_text, n, n % 6) for n in range(60)]
    texts += [f"{boilerplate} {make_random_text(n, n // 3)}" for n in range(10, 70)]
    # Sets of 100 and 80 shingles are exactly at the threshold, 100 and 79 are just below, and 64 and 52 span two bands.
    texts += [
        make_random_text(seed, size + 4)
        for seed, size in ((4, 100), (4, 80), (5, 100), (5, 79), (6, 64), (6, 52))
    ]
    texts += [make_random_text(7, n_words) for n_words in range(1, 12)]
    texts += [
        long_text,
        mutate_text(long_text, 1, 500),
        "Two  WORDS\n",
        "two\twords",
        "É a",
        "é a",
        "ha " * 900,
        "ha " * 5,
    ]
    texts += [None, None, "", "", " \n"]
    shingle_sets = {
        doc_id: windows(tokenize_lowercase(text), 5)
        for doc_id, text in enumerate(texts)
    }
    expected = [
        (doc_id, len(shingle_sets[doc_id]), min(group), len(group))
        for doc_id, group in components(shingle_sets).items()
    ]
    assert (
        sorted(
            map(
                tuple,
                find_near_duplicate_groups(
                    make_documents(spark, enumerate(texts))
                ).collect(),
            )
        )
        == expected
    )


def test_keeps_one_row_per_group(spark):
    text = make_random_text(1, 200)
    expected = [(5, text), (9, "other"), (7, None), (8, None)]
    docs_df = make_documents(
        spark, [(5, text), (None, text), (9, mutate_text(text, 1, 1)), *expected]
    )
    deduped_df = remove_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert Counter((row.doc_id, row.text) for row in deduped_df.collect()) == Counter(
        expected
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(1, 300),
    st.floats(0, 1),
    st.sampled_from([50, 80, 95, 100]),
    st.sampled_from([58, 64]),
    st.integers(0),
)
def test_similar_sets_share_a_segment_key_after_pruning(
    n_shared, split_fraction, min_percent, hash_bits, seed
):
    # Short hashes concentrate in a few segments, which exercises the rare case that the band-level key handles.
    config = SimilarityConfig(min_percent=min_percent)
    n_different = config.max_difference(n_shared)
    hashes = np.random.default_rng(seed).integers(
        0, 2**hash_bits, n_shared + n_different, dtype=np.uint64
    )
    split_index = int(split_fraction * n_different)
    shingle_sets = [
        np.sort(hashes[: split_index + n_shared]),
        np.sort(hashes[split_index:]),
    ]
    band = min(map(len, shingle_sets)).bit_length()
    assert all(band in config.bands(len(shingles)) for shingles in shingle_sets)
    left, right = (
        set(np.sort(keys)[n_prunable:])
        for keys, n_prunable in (sketch_segments(s, band, config) for s in shingle_sets)
    )
    assert left & right

    sketches = list(map(folded_sketch, shingle_sets))
    left, right = (
        np.bitwise_xor.reduce(sketch.reshape(-1, min(map(len, sketches))))
        for sketch in sketches
    )
    assert np.bitwise_count(left ^ right).sum() <= n_different


def test_rejects_threshold_too_low_for_banding():
    with pytest.raises(ValueError):
        SimilarityConfig(min_percent=40)
