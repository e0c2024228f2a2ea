"""Small synthetic corpora and reference implementations for tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Hashable, Iterable, Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "doc_key",
    "node",
    "score",
    "line",
    "digest",
    "length",
    "item",
    "words",
    "held_out",
    "a.b",
)
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def mutate_text(text: str, seed: int, num_changes: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = make_random_text(rng.getrandbits(32), 1)
    return " ".join(words)


def tokenize_lowercase(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", (text or "").translate(ASCII_LOWER))


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns that test for name collisions."""
    docs_df = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(2)
    return docs_df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )


def components(
    shingle_sets: Mapping[Hashable, frozenset], min_percent: int = 80
) -> dict[Hashable, set]:
    """Map each key to its connected component, linking pairs with Jaccard similarity of at least `min_percent`."""
    groups = {key: {key} for key in shingle_sets}
    for left, right in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= min_percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def windows(sequence: Sequence, width: int) -> frozenset:
    """Return the distinct shingles of length `width`. A shorter sequence is one shingle; an empty one has none."""
    starts = range(max(len(sequence) - width, 0) + 1) if sequence else ()
    return frozenset(tuple(sequence[start : start + width]) for start in starts)
