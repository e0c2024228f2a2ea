"""Detect licenses in documents using a positional inverted index of rare words.

Each template is indexed by the highest-IDF words of its first key phrase. When an indexed word
occurs in a document, its postings give the implied start position of each template. Intersecting
them on that position leaves a few candidates, which are verified against the key phrases and the
remaining template text. The index is small and ships in the task closure, so no shuffle is required.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from ratewright.llm.batches import make_byte_mask, split_batches, split_words
from ratewright.llm.documents import prepare_texts
from ratewright.llm.license_notices import LICENSE_NAMES, LICENSE_NOTICES

# After lowercasing, word characters are a-z, digits and all non-ASCII characters.
WORD_BYTES = make_byte_mask(b"0123456789abcdefghijklmnopqrstuvwxyz", range(0x80, 0x100))
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

INDEXED_WORDS = 3
# Maximum shift in words outside the first key phrase, and minimum fraction of template words that must match.
MAX_DRIFT = 4
MIN_COVERAGE = 0.75

MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "is_name": pa.bool_(),
        "start": pa.int64(),
        "end": pa.int64(),
        "score": pa.float64(),
    }
)
RESULT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_words": pa.int64(), "matches": pa.list_(MATCH_TYPE)}
)


class Template(NamedTuple):
    label: str
    is_name: bool
    words: list[int]
    phrases: list[slice]


class Match(NamedTuple):
    label: str
    is_name: bool
    start: int
    end: int
    score: float


class LicenseIndex:
    """Positional index of license templates, given as (label, text) pairs with key phrases in square brackets."""

    def __init__(
        self,
        names: Sequence[tuple[str, str]] = LICENSE_NAMES,
        notices: Sequence[tuple[str, str]] = LICENSE_NOTICES,
    ):
        self._vocabulary: dict[bytes, int] = {}
        self._templates = [self._parse(*entry, is_name=True) for entry in names]
        self._templates += [self._parse(*entry, is_name=False) for entry in notices]
        doc_freqs = Counter(
            word_id for template in self._templates for word_id in set(template.words)
        )
        self._idf = {
            word_id: math.log(1 + len(self._templates) / count)
            for word_id, count in doc_freqs.items()
        }

        self._postings: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self._postings_needed = []
        for template_id, (_, _, word_ids, phrases) in enumerate(self._templates):
            anchor_positions = range(phrases[0].start, phrases[0].stop)
            rarest_positions = sorted(
                anchor_positions, key=lambda position: -self._idf[word_ids[position]]
            )[:INDEXED_WORDS]
            self._postings_needed.append(len(rarest_positions))
            for position in rarest_positions:
                self._postings[word_ids[position]].append((template_id, position))

    def _parse(self, label: str, template_text: str, is_name: bool) -> Template:
        word_ids, phrases = [], []
        for i, segment in enumerate(
            re.split(rb"[\[\]]", template_text.encode().lower())
        ):
            start = len(word_ids)
            word_ids += [
                self._vocabulary.setdefault(word, len(self._vocabulary))
                for word in WORD.findall(segment)
            ]
            if i % 2 and len(word_ids) > start:
                phrases.append(slice(start, len(word_ids)))
        if not phrases:
            raise ValueError(f"the template {template_text!r} has no key phrase")
        return Template(label, is_name, word_ids, phrases)

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, list[list[Match]]]:
        """Return the word count and license matches for each text."""
        words = split_words(pc.ascii_lower(texts), WORD_BYTES)
        vocabulary = pa.array(list(self._vocabulary), pa.large_binary())
        vocab_ids = pc.index_in(words.distinct, vocabulary).fill_null(-1).to_numpy()
        word_ids = vocab_ids[words.codes]
        hits = np.flatnonzero(np.isin(vocab_ids, list(self._postings))[words.codes])
        rows = np.searchsorted(words.bounds, hits, side="right") - 1
        hit_counts = Counter(
            (row, doc_pos - template_pos, template_id)
            for row, doc_pos, word_id in zip(
                rows.tolist(),
                (hits - words.bounds[rows]).tolist(),
                word_ids[hits].tolist(),
            )
            for template_id, template_pos in self._postings[word_id]
        )
        matches: list[list[Match]] = [[] for _ in range(len(texts))]
        for (row, offset, template_id), count in hit_counts.items():
            if count == self._postings_needed[template_id]:
                doc_word_ids = word_ids[words.bounds[row] : words.bounds[row + 1]]
                if match := self._verify(
                    self._templates[template_id], doc_word_ids, offset
                ):
                    matches[row].append(match)
        return words.counts, [
            _drop_nested_matches(doc_matches) for doc_matches in matches
        ]

    def _verify(
        self, template: Template, doc_word_ids: np.ndarray, offset: int
    ) -> Match | None:
        """Return the match for `template` aligned to start at word `offset`, or None if it does not match."""
        alignment: dict[int, int] = {}

        def align_span(span: slice, max_drift: int) -> bool:
            for drift in sorted(range(-max_drift, max_drift + 1), key=abs):
                start = offset + span.start + drift
                end = offset + span.stop + drift
                if (
                    start >= 0
                    and doc_word_ids[start:end].tolist() == template.words[span]
                ):
                    alignment.update(
                        zip(range(span.start, span.stop), range(start, end))
                    )
                    return True
            return False

        anchor_phrase, *other_phrases = template.phrases
        if not align_span(anchor_phrase, 0) or not all(
            align_span(phrase, MAX_DRIFT) for phrase in other_phrases
        ):
            return None
        for position in set(range(len(template.words))) - set(alignment):
            align_span(slice(position, position + 1), MAX_DRIFT)
        if len(alignment) < MIN_COVERAGE * len(template.words):
            return None
        weights = [self._idf[word_id] for word_id in template.words]
        score = math.fsum(weights[position] for position in alignment) / math.fsum(
            weights
        )
        return Match(
            template.label,
            template.is_name,
            min(alignment.values()),
            max(alignment.values()) + 1,
            score,
        )


def scan_licenses(docs: DataFrame, index: LicenseIndex | None = None) -> DataFrame:
    """Return `doc_id`, `n_words` and license `matches` (in document order) for every row, regardless of ID.

    Each match has a `label`, `is_name` (a license name rather than a notice), zero-based word offsets
    `start` and `end` (exclusive), and a `score`, the IDF-weighted fraction of the template that matched.
    ASCII letters are lowercased and punctuation is ignored. Null text has no words and no matches.
    """
    scan = partial(_scan_batches, index or LicenseIndex())
    return (
        prepare_texts(docs)
        .select("doc_id", "text")
        .mapInArrow(scan, from_arrow_schema(RESULT_SCHEMA))
    )


def _drop_nested_matches(matches: list[Match]) -> list[Match]:
    """Drop notice matches contained in a longer one, such as a CC BY match inside a CC BY-NC notice."""
    filtered_matches, max_end = [], 0
    for match in sorted(
        matches, key=lambda match: (match.start, -match.end, -match.score)
    ):
        if match.is_name:
            filtered_matches.append(match)
        elif match.end > max_end:
            filtered_matches.append(match)
            max_end = match.end
    return filtered_matches


def _scan_batches(
    index: LicenseIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        yield pa.record_batch(
            [batch["doc_id"], *index.scan(batch["text"])], RESULT_SCHEMA
        )
