"""Detect and mask personally identifiable information (PII).

Structured identifiers are detected by pattern matching. Names, secrets, account names and personal
numbers have no fixed format and are tagged by a skip-chain conditional random field (CRF), which labels
a word consistently across a document: "Dr. Okafor" causes a later "Okafor" to be tagged as a name.
Plain lowercase mentions of a detected word, such as "okafor", are also reported.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ratewright.llm.batches import split_batches
from ratewright.llm.documents import prepare_texts
from ratewright.llm.entity_examples import generate_examples
from ratewright.llm.entity_features import FEATURE_COUNT, Tokens, build_token_graph
from ratewright.llm.identifiers import Span, find_identifiers
from ratewright.llm.skip_chain import SkipChainCRF, predict_labels, fit_crf

LABELS = ("outside", "name", "secret", "account", "number")

SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
RESULT_SCHEMA = pa.schema({"doc_id": pa.int64(), "spans": pa.list_(SPAN_TYPE)})


def find_personal_data(
    docs: DataFrame, tagger: SkipChainCRF | None = None
) -> DataFrame:
    """Return `doc_id` and the detected PII `spans` for every input row, regardless of its id.

    Each span has a `kind`, `start` and exclusive `end`, in code points. Spans are ordered by kind
    (email, ip, card, phone, name, secret, account, number), then by start. The first four kinds may
    overlap each other, and tokens inside them are not reported again. Null or empty text has no
    spans. Requires no shuffle.
    """
    return _prepare_utf8_texts(docs).mapInArrow(
        partial(_span_batches, tagger or default_tagger()),
        from_arrow_schema(RESULT_SCHEMA),
    )


def mask_personal_data(
    docs: DataFrame, tagger: SkipChainCRF | None = None
) -> DataFrame:
    """Return `doc_id` and `text` with each PII span replaced by its kind, e.g. "[email]". Null text becomes empty."""
    mask_fn = partial(_mask_batches, tagger or default_tagger())
    return _prepare_utf8_texts(docs).mapInArrow(mask_fn, "doc_id long, text string")


def train_tagger(annotated_df: DataFrame, max_examples: int = 2000) -> SkipChainCRF:
    """Train a tagger on `text` and `spans`, collecting at most `max_examples` rows sampled by hash."""
    sample = (
        annotated_df.select("text", "spans")
        .dropna()
        .orderBy(F.xxhash64("text"))
        .limit(max_examples)
        .collect()
    )
    return fit_tagger(
        [
            (text, [Span(span.kind, span.start, span.end) for span in spans])
            for text, spans in sample
        ]
    )


def fit_tagger(examples: Sequence[tuple[str, Sequence[Span]]]) -> SkipChainCRF:
    tokens, graph = build_token_graph(
        pa.array([text for text, _ in examples], pa.string())
    )
    labels = np.zeros(len(tokens.rows), dtype=np.intp)
    for row, (_, spans) in enumerate(examples):
        for span in spans:
            if span.kind in LABELS:
                labels[_overlapping_tokens(tokens, row, span)] = LABELS.index(span.kind)
    return fit_crf(graph, labels[tokens.is_node], FEATURE_COUNT, len(LABELS))


@cache
def default_tagger() -> SkipChainCRF:
    """Return the default tagger, trained on synthetic examples."""
    return fit_tagger(generate_examples())


def find_spans(texts: pa.Array, tagger: SkipChainCRF) -> list[list[Span]]:
    """Return the PII spans for each text in a batch."""
    spans = find_identifiers(texts)
    tokens, graph = build_token_graph(texts)
    labels = np.zeros(len(tokens.rows), dtype=np.intp)
    labels[tokens.is_node] = predict_labels(tagger, graph)
    is_reportable = ~tokens.only_evidence
    for row, identifier_spans in enumerate(spans):
        for span in identifier_spans:
            is_reportable[_overlapping_tokens(tokens, row, span)] = False
    label_by_word = np.zeros_like(labels)
    np.maximum.at(label_by_word, tokens.words, labels * is_reportable)
    labels = (
        np.where(tokens.is_node, labels, label_by_word[tokens.words]) * is_reportable
    )

    adjacent_indices = np.flatnonzero(tokens.adjoins)
    continues_span = np.zeros(len(labels) + 1, dtype=bool)
    continues_span[adjacent_indices] = (
        labels[adjacent_indices - 1] == labels[adjacent_indices]
    )
    for label_id, kind in enumerate(LABELS[1:], 1):
        first_tokens, last_tokens = (
            np.flatnonzero((labels == label_id) & ~is_joined)
            for is_joined in (continues_span[:-1], continues_span[1:])
        )
        for row, start, end in zip(
            tokens.rows[first_tokens],
            tokens.starts[first_tokens].tolist(),
            tokens.ends[last_tokens].tolist(),
        ):
            spans[row].append(Span(kind, start, end))
    return spans


def _prepare_utf8_texts(docs: DataFrame) -> DataFrame:
    return prepare_texts(docs).select("doc_id", F.make_valid_utf8("text").alias("text"))


def _overlapping_tokens(tokens: Tokens, row: int, span: Span) -> slice:
    """Return the slice of tokens that overlap `span` in the text at index `row`."""
    row_start, row_end = np.searchsorted(tokens.rows, [row, row + 1])
    first_token = np.searchsorted(
        tokens.ends[row_start:row_end], span.start, side="right"
    )
    return slice(
        row_start + first_token,
        row_start + np.searchsorted(tokens.starts[row_start:row_end], span.end),
    )


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        if start >= position:
            parts += [text[position:start], f"[{kind}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]])


def _span_batches(
    tagger: SkipChainCRF, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        yield pa.record_batch(
            [batch["doc_id"], find_spans(batch["text"], tagger)], RESULT_SCHEMA
        )


def _mask_batches(
    tagger: SkipChainCRF, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        masked_texts = list(
            map(
                _mask_spans,
                batch["text"].to_pylist(),
                find_spans(batch["text"], tagger),
            )
        )
        yield pa.record_batch([batch["doc_id"], masked_texts], batch.schema)
