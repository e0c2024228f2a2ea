"""Token graph construction for PII tagging: tokens, their features, and chain and skip edges.

Features come from a token's shape, a small lexicon, and the surrounding punctuation and tokens, never from
the word itself, so the tagger generalises to unseen words. A plain lower-case word with no cue carries no
signal, so it is not a node and only contributes features to its neighbours. If it repeats a node in the
same document (other than an initial), it is still emitted as a token so that it shares that word's label.
"""

from __future__ import annotations

import re
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratewright.llm.batches import (
    ByteRuns,
    make_byte_mask,
    find_runs,
    group_sums,
    text_bytes,
)
from ratewright.llm.skip_chain import Graph

# Positive and negative cue words for PII, in English, German, French and Spanish.
LEXICON = {
    "title": (
        "mr",
        "mrs",
        "ms",
        "miss",
        "dr",
        "prof",
        "herr",
        "frau",
        "mme",
        "madame",
        "monsieur",
        "señor",
        "señora",
    ),
    "address": (
        "dear",
        "regards",
        "sincerely",
        "signed",
        "attn",
        "lieber",
        "liebe",
        "cordialement",
        "estimado",
    ),
    "role": (
        "name",
        "named",
        "author",
        "contact",
        "patient",
        "customer",
        "applicant",
        "insured",
        "nombre",
        "heiße",
    ),
    "secret": (
        "password",
        "passwd",
        "pwd",
        "passphrase",
        "passwort",
        "contraseña",
        "apikey",
        "bearer",
    ),
    "key": ("key", "token", "secret"),
    "account": (
        "user",
        "username",
        "userid",
        "login",
        "benutzername",
        "identifiant",
        "usuario",
    ),
    "number": (
        "ssn",
        "passport",
        "iban",
        "phone",
        "telephone",
        "tel",
        "mobile",
        "fax",
        "call",
        "account",
        "telefon",
    ),
    "copula": ("is", "ist", "est", "es", "number", "no"),
    "given_name": (
        "alice",
        "anna",
        "barbara",
        "carlos",
        "carmen",
        "daniel",
        "david",
        "elizabeth",
        "emily",
        "emma",
        "françois",
        "hans",
        "james",
        "jane",
        "javier",
        "jean",
        "jennifer",
        "john",
        "jorge",
        "josé",
        "juan",
        "julia",
        "jürgen",
        "klaus",
        "laura",
        "linda",
        "lucía",
        "maria",
        "marie",
        "mary",
        "michael",
        "mohammed",
        "olivia",
        "patricia",
        "paul",
        "peter",
        "pierre",
        "richard",
        "robert",
        "sarah",
        "sophie",
        "stefan",
        "susan",
        "thomas",
        "william",
    ),
    "thing": (
        "inc",
        "ltd",
        "gmbh",
        "company",
        "university",
        "foundation",
        "street",
        "avenue",
        "license",
        "us",
        "sir",
    ),
}

# Shapes for tokens containing a digit, hyphen or underscore; the first match takes precedence.
CODE_SHAPES = {
    "vendor_key": r"A[KS]IA[A-Z0-9]{16}|(?:gh[opsu]_|github_pat_|sk-|[sr]k_live_|xox[abp]-|AIza|glpat-)[\w-]{16,}",
    "personal_number": r"\d{3}-\d{2,3}-\d{4}|[A-Z]{2}\d{2}[A-Z]{0,4}\d{10,26}",
    "short_number": r"[-+]?\d{1,4}",
    "date": r"\d{4}-\d\d-\d\d|\d{1,2}/\d{1,2}/\d{2,4}|\d{4}-\d{4}",
    "long_number": r"[-+/]*\d[-+/\d]*",
    "long_code": r"(?=\D*\d).{16,}",
    "code": r"\D*\d.*",
}
SHAPES = ("lower", "capitalised", "initial", "upper", "mixed", *CODE_SHAPES)
# Types of separator between two tokens; the last match takes precedence.
GAP_TYPES = (
    "space",
    "other",
    "comma",
    "stop",
    "line",
    "dot",
    "assignment",
    "handle",
    "at",
)

TOKEN_BYTES = make_byte_mask(
    (string.ascii_letters + string.digits + "_-+/").encode(), range(0x80, 0x100)
)
CODE_BYTES = make_byte_mask((string.digits + "_-").encode())
CODE_SHAPE = re.compile(
    "|".join(f"(?P<{name}>{pattern})" for name, pattern in CODE_SHAPES.items())
)
WORD_TO_CLASS = {
    word: class_id
    for class_id, words in enumerate(LEXICON.values(), 1)
    for word in words
}
LEXICON_CLASSES = ("", *LEXICON)

# Each feature crosses a token's shape with one context attribute, whose values are all below FACT_VALUES.
FACTS = 9
FACT_VALUES = len(LEXICON_CLASSES) * max(
    len(LEXICON_CLASSES), len(SHAPES), len(GAP_TYPES)
)
FEATURE_COUNT = FACTS * FACT_VALUES * len(SHAPES)


class Tokens(NamedTuple):
    """Graph nodes and their lower-case repeats, each with its text's row index and its code point offsets."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    only_evidence: (
        np.ndarray
    )  # words in an email local part are evidence for other mentions, but not entities themselves
    is_node: np.ndarray
    words: np.ndarray  # zero-based id shared by all mentions of a word within one text
    adjoins: (
        np.ndarray
    )  # whether a token can be merged into one span with the previous token


def build_token_graph(texts: pa.Array) -> tuple[Tokens, Graph]:
    data, text_offsets = text_bytes(texts)
    runs = find_runs(data, text_offsets, _token_byte_mask(data))
    distinct_shapes, distinct_classes, normalised_ids = _extract_word_features(
        runs.distinct.cast(pa.large_string())
    )
    shapes = distinct_shapes[runs.codes]
    classes = distinct_classes[runs.codes]
    gaps = _classify_gaps(data, runs)
    rows = runs.owners

    cue_classes = [LEXICON_CLASSES.index(name) for name in ("secret", "key", "account")]
    follows_cue = np.isin(np.roll(classes, 1), cue_classes) & (
        gaps == GAP_TYPES.index("assignment")
    ) | (gaps == GAP_TYPES.index("handle"))
    before_at = np.roll(gaps == GAP_TYPES.index("at"), -1)
    in_local_part = before_at | np.roll(
        before_at & (gaps == GAP_TYPES.index("dot")), -1
    )
    is_node = (shapes != SHAPES.index("lower")) | follows_cue | in_local_part
    nodes = np.flatnonzero(is_node)
    node_rows = rows[nodes]
    word_keys = rows << 32 | normalised_ids[runs.codes]
    matches_node = pc.is_in(
        pa.array(word_keys),
        pa.array(word_keys[is_node & (shapes != SHAPES.index("initial"))]),
    )
    selected = np.flatnonzero(is_node | matches_node.to_numpy(zero_copy_only=False))

    def get_shifted(values: np.ndarray, shift: int, default: int = 0) -> np.ndarray:
        neighbours = nodes + shift
        in_same_text = (neighbours >= runs.bounds[node_rows]) & (
            neighbours < runs.bounds[node_rows + 1]
        )
        return np.where(
            in_same_text, values.take(neighbours, mode="clip"), default
        ).astype(np.int32)

    gap = get_shifted(gaps, 0)
    next_gap = get_shifted(gaps, 1, GAP_TYPES.index("line"))
    attributes = (
        in_local_part[nodes],
        gap,
        get_shifted(classes, 0),
        get_shifted(classes, -1),
        get_shifted(classes, -1) * len(GAP_TYPES) + gap,
        get_shifted(classes, -2) * len(LEXICON_CLASSES) + get_shifted(classes, -1),
        get_shifted(classes, 1) * len(GAP_TYPES) + next_gap,
        get_shifted(shapes, -1) * len(GAP_TYPES) + gap,
        get_shifted(shapes, 1) * len(GAP_TYPES) + next_gap,
    )
    features = (np.column_stack(attributes) + np.arange(FACTS) * FACT_VALUES) * len(
        SHAPES
    ) + shapes[nodes, None]

    chain_edges = np.flatnonzero(_is_adjacent(nodes, gaps))[:, None] + [-1, 0]
    node_keys = word_keys[nodes]
    order = np.argsort(node_keys, kind="stable")
    skip_edges = order[np.flatnonzero(np.diff(node_keys[order]) == 0)[:, None] + [0, 1]]

    continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)
    text_starts = (text_offsets - np.searchsorted(continuation_offsets, text_offsets))[
        rows[selected]
    ]
    byte_offsets = runs.starts[selected], runs.ends[selected]
    starts, ends = (
        offsets - np.searchsorted(continuation_offsets, offsets) - text_starts
        for offsets in byte_offsets
    )
    only_evidence = (in_local_part & ~follows_cue)[selected]
    word_ids = np.unique(word_keys[selected], return_inverse=True)[1]
    tokens = Tokens(
        rows[selected],
        starts,
        ends,
        only_evidence,
        is_node[selected],
        word_ids,
        _is_adjacent(selected, gaps),
    )
    return tokens, Graph(features, (chain_edges, skip_edges))


def _is_adjacent(token_indices: np.ndarray, gaps: np.ndarray) -> np.ndarray:
    """Check whether each selected token directly follows the previous selected token within a phrase."""
    phrase_gaps = [GAP_TYPES.index(name) for name in ("space", "other", "dot")]
    return (np.diff(token_indices, prepend=-2) == 1) & np.isin(
        gaps[token_indices], phrase_gaps
    )


def _token_byte_mask(data: np.ndarray) -> np.ndarray:
    """Mark letters, digits and connectors, excluding UTF-8 punctuation and symbols (lead bytes 0xC2 and 0xE2)."""
    mask = TOKEN_BYTES.take(data)
    for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
        mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(width)] = False
    return mask


def _extract_word_features(
    words: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each distinct word's shape, lexicon class, and a normalised id that ignores case and hyphens."""

    def to_numpy(values: pa.Array) -> np.ndarray:
        return values.to_numpy(zero_copy_only=False)

    lowercased = pc.utf8_lower(words)
    shape_masks = {
        "lower": to_numpy(pc.equal(words, lowercased)),
        "initial": to_numpy(pc.utf8_length(words)) == 1,
        "capitalised": to_numpy(pc.utf8_is_title(words)),
        "upper": to_numpy(pc.utf8_is_upper(words)),
    }
    shapes = np.select(
        list(shape_masks.values()),
        list(map(SHAPES.index, shape_masks)),
        SHAPES.index("mixed"),
    ).astype(np.int8)
    lexicon_indices = to_numpy(
        pc.index_in(lowercased, pa.array(list(WORD_TO_CLASS), words.type)).fill_null(-1)
    )
    classes = np.array([*WORD_TO_CLASS.values(), 0], np.int8)[lexicon_indices]

    data, offsets = text_bytes(words)
    code_indices = np.flatnonzero(group_sums(CODE_BYTES.take(data), offsets))
    for index, word in zip(code_indices, words.take(code_indices).to_pylist()):
        if shape_match := CODE_SHAPE.fullmatch(word):
            shapes[index] = SHAPES.index(shape_match.lastgroup)
        else:
            classes[index] = WORD_TO_CLASS.get(re.split("[-_]", word)[-1].lower(), 0)
    return (
        shapes,
        classes,
        to_numpy(pc.replace_substring(lowercased, "-", "").dictionary_encode().indices),
    )


def _classify_gaps(data: np.ndarray, runs: ByteRuns) -> np.ndarray:
    """Classify the gap before each token by its first two bytes and its last. The start of a text counts as a newline."""
    gap_starts = np.roll(runs.ends, 1)
    first_byte = data.take(gap_starts, mode="clip")
    last_byte = data[runs.starts - 1]
    is_single_byte = runs.starts - gap_starts == 1
    delimiter = np.where(
        (first_byte == ord(" ")) & ~is_single_byte,
        data.take(gap_starts + 1, mode="clip"),
        first_byte,
    )
    gap_masks = {
        "other": delimiter != ord(" "),
        "comma": delimiter == ord(","),
        "stop": make_byte_mask(b".!?")[delimiter],
        "line": last_byte == ord("\n"),
        "dot": is_single_byte & (first_byte == ord(".")),
        "assignment": make_byte_mask(b":=")[delimiter]
        | (first_byte == ord('"'))
        & (data.take(gap_starts + 1, mode="clip") == ord(":")),
        "handle": last_byte == ord("@"),
        "at": is_single_byte & (last_byte == ord("@")),
    }
    gaps = np.zeros(len(gap_starts), np.int8)
    for name, mask in gap_masks.items():
        gaps[mask] = GAP_TYPES.index(name)
    gaps[runs.bounds[:-1][runs.counts > 0]] = GAP_TYPES.index("line")
    return gaps
