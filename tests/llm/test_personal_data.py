"""Tests for PII patterns, the skip-chain CRF, and tagging. All names, numbers and credentials here are synthetic."""

import hashlib
import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewright.llm.entity_examples import generate_examples
from ratewright.llm.identifiers import IDENTIFIER_PATTERNS, find_identifiers
from ratewright.llm.personal_data import (
    LABELS,
    default_tagger,
    find_personal_data,
    find_spans,
    mask_personal_data,
    train_tagger,
)
from ratewright.llm.queries import personal_data_spans
from ratewright.llm.skip_chain import SkipChainCRF, Graph, compute_marginals
from tests.llm.corpora import make_documents


def find_tagged_values(text, tagger=None):
    _, spans = find_spans(pa.array(["é", text]), tagger or default_tagger())
    return [(kind, text[start:end]) for kind, start, end in spans]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("😀 a@b.c_d@e.f, not a@b", [("email", "a@b.c"), ("email", "_d@e.f")]),
        ("at 192.0.2.0001.5 or 999.192.0.2.1", [("ip", "192.0.2.0001")]),
        (
            "4111 1111-1111 1111, 4111111111111112, 4111111111111111 0000",
            [("card", "4111 1111-1111 1111")],
        ),
        ("+1 (202) 555-0100. or +1 23", [("phone", "+1 (202) 555-0100")]),
        ("password: hunter2\nthen type hunter2 again", [("secret", "hunter2")] * 2),
        (
            'set api_key = "0a1b2c3d4e5f6a7b8c9d0e1f" here',
            [("secret", "0a1b2c3d4e5f6a7b8c9d0e1f")],
        ),
        (
            "my name is Zoë Quandt, and my ssn is 000-12-3456.",
            [("name", "Zoë Quandt"), ("number", "000-12-3456")],
        ),
        ("lost.%%% Of%%% old&&& The&&& Town (north) and Paris's mayor", []),
        ("follow @nobody there", [("account", "nobody")]),
        (
            "The Apache License, Version 2.0. Well, commit 0a1b2c3d4e5f6a7b8c9d fixed it on 2020-01-02.",
            [],
        ),
    ],
)
def test_spans_match_hand_labelled_examples(text, expected):
    assert find_tagged_values(text) == expected


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("a1.@ +-_", max_size=40) | st.text("12.", max_size=30))
def test_optimized_scan_matches_plain_regex_search(text):
    expected = [
        (spec.kind, *m.span())
        for spec in IDENTIFIER_PATTERNS
        for m in re.finditer(spec.pattern, text)
        if spec.is_valid(m[0])
    ]
    assert find_identifiers(pa.array([text])) == [expected]


def test_distant_mention_is_tagged_via_skip_edge():
    suffix = "The night was long. " * 300 + "Okafor went home."
    assert find_tagged_values(suffix) == []
    text = f"We met Dr. Okafor there. {suffix}"
    tagger = default_tagger()
    assert find_tagged_values(text) == [("name", "Okafor")] * 2
    linear_chain_tagger = tagger._replace(
        potentials=tagger.potentials * np.float32([[[1]], [[0]]])
    )
    assert find_tagged_values(text, linear_chain_tagger) == [("name", "Okafor")]
    assert find_spans(pa.array([text, suffix]), tagger)[1] == []


@pytest.mark.parametrize(
    ("opening", "kind", "word"),
    [
        ("password:", "secret", "swordfish"),
        ("password:", "secret", "剑鱼"),
        ("login:", "account", "nobody"),
        ("We met Dr.", "name", "Okafor"),
    ],
)
def test_lowercase_mention_inherits_label_of_first_mention(opening, kind, word):
    suffix = f"The night was long, and we typed {word.lower()} into the form."
    text = f"{opening} {word}\n{suffix}"
    assert find_tagged_values(text) == [(kind, word), (kind, word.lower())]
    assert find_spans(pa.array([text, suffix]), default_tagger())[1] == []


def test_tags_all_lowercase_mentions_without_false_positives():
    text = "try swordfish now. password: swordfish\n" + "and swordfish is it. " * 30
    assert find_tagged_values(text) == [("secret", "swordfish")] * 32
    text = "Dear John Smith, the file is in. The rest went to john smith the same day."
    assert find_tagged_values(text) == [("name", "John Smith"), ("name", "john smith")]
    assert ("name", "a") not in find_tagged_values("We met Dr. A Okafor on a bus.")
    assert find_tagged_values("ask support@example.com for support") == [
        ("email", "support@example.com")
    ]


@pytest.mark.parametrize(
    ("skips", "tolerance"), [([[1, 3]], 1e-9), ([[0, 3], [2, 4]], 0.02)]
)
def test_marginals_are_exact_on_tree_and_approximate_on_loopy_graph(skips, tolerance):
    rng = np.random.default_rng(0)
    crf = SkipChainCRF(rng.normal(size=(5, 3)), rng.normal(scale=0.7, size=(2, 3, 3)))
    graph = Graph(
        np.arange(5)[:, None], (np.array([[0, 1], [1, 2], [3, 4]]), np.array(skips))
    )
    exact = np.zeros((3, 5))
    for labels in itertools.product(range(3), repeat=5):
        pairwise_score = sum(
            crf.potentials[kind, labels[a], labels[b]]
            for kind in (0, 1)
            for a, b in graph.edges[kind]
        )
        exact[labels, range(5)] += np.exp(
            crf.weights[range(5), labels].sum() + pairwise_score
        )
    assert compute_marginals(crf, graph)[0] == pytest.approx(
        exact / exact.sum(axis=0), abs=tolerance
    )


def test_held_out_accuracy_of_tagger_trained_on_dataframe(spark):
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    tagger = train_tagger(
        spark.createDataFrame(generate_examples(), schema), max_examples=500
    )
    texts, spans = zip(*generate_examples(300, seed=1))

    def is_reported(doc_index, span):
        """Check that the span has a tagger label. Exclude names in email addresses, which are reported as emails."""
        return span.kind in LABELS and not texts[doc_index].startswith("@", span.end)

    expected, predicted = (
        {
            (doc_index, *span)
            for doc_index, doc_spans in enumerate(spans_by_doc)
            for span in doc_spans
            if is_reported(doc_index, span)
        }
        for spans_by_doc in (spans, find_spans(pa.array(texts), tagger))
    )
    assert len(expected & predicted) >= 0.9 * max(len(expected), len(predicted))


def test_masking_handles_edge_case_rows(spark):
    long_prefix = "x" * 1_500_000 + " " + "9" * 5000 + ".1.1.1 "
    rows = [(1, "é 192.0.2.1@example.com!")] * 2 + [
        (None, None),
        (2, ""),
        (3, long_prefix + "a@b.c"),
    ]
    masked = list(map(tuple, mask_personal_data(make_documents(spark, rows)).collect()))
    assert masked == [
        (1, "é [email]!"),
        (1, "é [email]!"),
        (None, ""),
        (2, ""),
        (3, long_prefix + "[email]"),
    ]
    assert find_personal_data(make_documents(spark, [])).isEmpty()


def test_report_hashes_only_identifier_spans(spark, tmp_path):
    make_documents(spark, [(1, "192.0.2.1 a@b.c pwd=x1"), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    identifier_spans = "email:10:15,ip:0:9"
    assert sorted(map(tuple, personal_data_spans(spark, str(tmp_path)).collect())) == [
        (
            1,
            1,
            1,
            0,
            0,
            hashlib.sha256(identifier_spans.encode()).hexdigest(),
            f"{identifier_spans},secret:20:22",
        ),
        (2, 0, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]
