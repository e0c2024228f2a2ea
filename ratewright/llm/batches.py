"""Vectorised NumPy and Arrow helpers for processing text batches on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

# Intermediate arrays use tens of bytes per input byte, so texts are processed in slices of about this size.
SLICE_BYTES = 1 << 20


def make_byte_mask(*groups: Iterable[int]) -> np.ndarray:
    """Build a boolean lookup table that is true for the given byte values."""
    mask = np.zeros(256, dtype=bool)
    mask[[value for group in groups for value in group]] = True
    return mask


NOT_SPACE = ~make_byte_mask(b" \t\n\v\f\r")


class ByteRuns(NamedTuple):
    """Dictionary-encoded byte runs, such as words, in the order they appear in a text batch."""

    starts: np.ndarray  # offsets into the batch's byte buffer
    ends: np.ndarray
    bounds: np.ndarray  # text i contains runs bounds[i] to bounds[i + 1] (exclusive)
    codes: np.ndarray  # each run's index in `distinct`
    distinct: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        return offsets_to_group_ids(self.bounds)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each contiguous group of values, returning zero for empty groups."""
    sums = np.zeros(
        len(offsets) - 1, dtype=np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap `data` in a zero-copy Arrow binary array, split at `offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of each text. `texts` must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices of about `target_bytes` each. A single text is never split, even if it is larger."""
    if len(texts):
        block_ids = text_bytes(texts)[1][:-1] // target_bytes
        boundaries = [0, *(np.flatnonzero(np.diff(block_ids)) + 1).tolist(), len(texts)]
        yield from map(slice, boundaries, boundaries[1:])


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that the `text` column of each holds about `target_bytes`."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in iter_text_slices(batch["text"], target_bytes)
        )


def find_runs(data: np.ndarray, offsets: np.ndarray, mask: np.ndarray) -> ByteRuns:
    """Find the maximal runs of bytes selected by `mask`. Runs never cross a text boundary."""
    is_boundary = np.ones(len(data) + 1, dtype=bool)
    is_boundary[1:-1] = mask[1:] != mask[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_selected = mask[boundaries[:-1]]
    starts = boundaries[:-1][is_selected]
    ends = boundaries[1:][is_selected]
    encoded = to_binary_array(
        data[mask], counts_to_offsets(ends - starts)
    ).dictionary_encode()
    return ByteRuns(
        starts,
        ends,
        np.searchsorted(starts, offsets),
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )


def split_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> ByteRuns:
    data, offsets = text_bytes(texts)
    return find_runs(data, offsets, word_bytes.take(data))


def hash_words(words: ByteRuns) -> np.ndarray:
    """Return a 64-bit hash of every word, hashing each distinct word only once."""
    hashes = map(
        xxhash.xxh3_64_intdigest, words.distinct.to_numpy(zero_copy_only=False)
    )
    return np.fromiter(hashes, np.uint64, len(words.distinct))[words.codes]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
