"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratewright.llm.batches import (
    to_binary_array,
    counts_to_offsets,
    make_byte_mask,
    offsets_to_group_ids,
    split_batches,
    text_bytes,
)
from ratewright.llm.documents import prepare_texts

ID_TYPE = np.dtype("<u4")
SLICE_BYTES = 4 << 20
MAX_CACHED_WORDS = 500_000
MAX_CACHED_WORD_BYTES = 48
WORDS_PER_CALL = 64

# Leading bytes of UTF-8 characters that are guaranteed not to be whitespace.
VISIBLE_BYTES = make_byte_mask(range(0x21, 0x7F), range(0xC3, 0xE1), range(0xE4, 0xF5))


def resolve_tokenizer_path(
    filename: str = "byte_bpe_50k.json", tokenizer_dir: str | None = None
) -> str:
    """Return the path to a tokenizer in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int = 2048, end_id: int = 0
) -> DataFrame:
    """Return one row per piece: `doc_id`, `piece` (0-based), `start`, `length` and `ids` (little-endian uint32).

    `end_id` is appended to every document, so null or empty text yields a single one-token piece.
    Only documents longer than `max_length` tokens are split: the first piece may be shorter, and the
    rest are full length. Each input row is processed independently, regardless of its id. The
    tokenizer file is read only on the driver.
    """
    encoder = WordEncoder(Tokenizer.from_file(tokenizer_path))
    texts = prepare_texts(docs).select(
        "doc_id", F.make_valid_utf8("text").alias("text")
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    # Python workers reuse their copy of a broadcast variable, so cached words persist across tasks.
    word_cache = docs.sparkSession.sparkContext.broadcast({})
    return texts.mapInArrow(
        partial(_piece_batches, encoder, word_cache, max_length, end_id), schema
    )


class WordEncoder:
    """Tokenizer wrapper that caches token ids per word to avoid re-encoding repeated words.

    A plain byte-level tokenizer never merges across the boundary before the last whitespace character
    preceding a word, so texts can safely be split there. Other tokenizers encode whole texts instead.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer, self.known = tokenizer, {}
        config = json.loads(tokenizer.to_str())
        byte_level_config = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        added_tokens = config["added_tokens"]
        self._can_cut = (
            config["normalizer"] is None
            and byte_level_config.items() <= (config["pre_tokenizer"] or {}).items()
            and all(re.fullmatch("[!-~]+", token["content"]) for token in added_tokens)
            and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
        )
        self._starts_word = VISIBLE_BYTES & ~make_byte_mask(
            token["content"].encode()[0] for token in added_tokens
        )
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._token_bytes = np.array(
            [
                len(tokenizer.id_to_token(token_id) or "")
                for token_id in range(tokenizer.get_vocab_size())
            ]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._can_cut:
            return self._encode_whole(texts)
        data, offsets = text_bytes(texts)
        is_split_point = self._cut_points(data, offsets)
        is_split_point[offsets] = True
        split_points = np.flatnonzero(is_split_point)
        words = to_binary_array(data, split_points).dictionary_encode()
        ids, word_offsets = text_bytes(
            self._recall(words.dictionary).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            word_offsets[np.searchsorted(split_points, offsets)] // ID_TYPE.itemsize,
        )

    def _cut_points(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the spaces and newlines that directly precede a word in the same text."""
        is_split_point = np.zeros(len(data) + 1, dtype=bool)
        whitespace_indices = np.flatnonzero(
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        )
        is_split_point[whitespace_indices] = self._starts_word[
            data[whitespace_indices + 1]
        ]
        is_split_point[offsets - 1] = False
        return is_split_point

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = [
            np.array(encode([text])[0].ids, ID_TYPE)
            for text in texts.cast(pa.large_string()).to_pylist()
        ]
        return np.concatenate(ids), counts_to_offsets(list(map(len, ids)))

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words in the cache, encoding any misses."""
        # Evict the newest entries first, since common words tend to be cached early.
        if len(self.known) > MAX_CACHED_WORDS:
            for _ in range(len(self.known) - MAX_CACHED_WORDS * 3 // 4):
                self.known.popitem()
        keys = words.to_numpy(zero_copy_only=False)
        encodings = np.fromiter(map(self.known.get, keys), object, len(keys))
        if len(cache_misses := np.flatnonzero(~encodings.astype(bool))):
            data, offsets = text_bytes(words.take(cache_misses))
            encodings[cache_misses] = self._encode_words(data, offsets).to_numpy(
                zero_copy_only=False
            )
            cacheable = cache_misses[np.diff(offsets) <= MAX_CACHED_WORD_BYTES]
            self.known.update(zip(keys[cacheable], encodings[cacheable]))
        return pa.array(encodings, pa.large_binary())

    def _encode_words(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Encode batches of words concatenated at split points, then recover each word's ids from token lengths."""
        joins_previous = self._cut_points(data, offsets)[offsets]
        joins_previous[::WORDS_PER_CALL] = False
        ids, _ = self._encode_whole(to_binary_array(data, offsets[~joins_previous]))
        return to_binary_array(
            ids,
            np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets)
            * ID_TYPE.itemsize,
        )


def _piece_batches(
    encoder: WordEncoder,
    memory: Broadcast[dict],
    max_length: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder.known = memory.value
    for batch in split_batches(batches, SLICE_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        token_counts = np.diff(offsets) + 1
        piece_offsets = counts_to_offsets(-(-token_counts // max_length))
        row_indices = offsets_to_group_ids(piece_offsets)
        piece_indices = np.arange(len(row_indices)) - piece_offsets[row_indices]
        end = ((token_counts - 1) % max_length + 1)[
            row_indices
        ] + piece_indices * max_length
        start = np.maximum(end - max_length, 0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": start,
                "length": end - start,
                "ids": to_binary_array(
                    ids, counts_to_offsets(end - start) * ID_TYPE.itemsize
                ).cast(pa.binary()),
            }
        )
