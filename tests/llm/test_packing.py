"""Tests for per-word tokenization, bin packing, and the round trip between documents and packed sequences."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ratewright.llm.linear_grouping import plan_bins, round_up_sizes
from ratewright.llm.packing import assemble_sequences, pack_pieces
from ratewright.llm.tokenizing import (
    WordEncoder,
    tokenize_into_pieces,
    resolve_tokenizer_path,
)
from tests.llm.corpora import make_documents, make_random_text

SPACES = [" ", "  ", "\n", "\n\n", "\t", "\xa0", "\N{EM SPACE}", "\x1c"]
FRAGMENTS = [*SPACES, "a", "The", "'s", "é", "語", "😀", "12", ".", "<|endoftext|>"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(request.param))
    return tokenizer, WordEncoder(tokenizer)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_word_encoder_matches_tokenizer_ids(encoders, texts):
    tokenizer, encoder = encoders
    token_ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == expected


def test_groups_have_equal_cardinality():
    sizes, demand = round_up_sizes(np.array([0, 0, 1, 3, 0, 2, 2, 4]), 3)
    assert sizes.tolist() == [3, 6, 7] and demand.tolist() == [4, 4, 4]


def test_bin_plan_outperforms_best_fit_decreasing():
    # The classic worst case: best-fit decreasing uses 11/9 of the optimal number of bins.
    plan = plan_bins({51: 6 * 10**9, 27: 6 * 10**9, 26: 6 * 10**9, 23: 12 * 10**9}, 100)
    assert sum(n_bins for _, n_bins in plan) <= 9 * 10**9 + 20


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 128), st.integers(1, 9) | st.integers(1, 10**12)),
    st.integers(1, 30),
)
def test_bin_plan_assigns_each_piece_once_within_capacity(histogram, n_groups):
    assigned_counts = Counter()
    for pieces, n_bins in plan_bins(histogram, 128, n_groups):
        assert n_bins > 0 and 0 < sum(pieces.elements()) <= 128
        assigned_counts.update(
            {length: count * n_bins for length, count in pieces.items()}
        )
    assert assigned_counts == histogram


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [(n, make_random_text(n, n % 37)) for n in range(200)] + [
        (300, make_random_text(1, 3000)),
        (301, " a" * 127),
        (302, " a" * 128),
    ]
    rows += [(None, "no id"), (303, None), rows[5]]
    packed_df = pack_pieces(
        tokenize_into_pieces(
            make_documents(spark, rows), resolve_tokenizer_path(), 128
        ),
        128,
    )
    sequence_rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequence_rows
    }

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        ends = sorted(range(len(token_ids), 0, -128))
        expected.update(
            (doc_id, n, start, *token_ids[start:end])
            for n, (start, end) in enumerate(zip([0, *ends], ends))
        )
    pieces = packed_df.collect()
    assert (
        Counter(
            (*row[:3], *sequences[row.sequence_id][row.offset :][: row.length])
            for row in pieces
        )
        == expected
    )
    assert max(map(len, sequences.values())) == 128 and set(sequences) == set(
        range(len(sequences))
    )
    assert len(sequences) <= sum(row.length for row in pieces) / 128 + 3


@pytest.mark.parametrize("length", [None, 9])
def test_rejects_null_or_oversized_piece_length(spark, length):
    with pytest.raises(ValueError):
        pack_pieces(spark.createDataFrame([(length,)], "length long"), 8)
