"""Tests for fuzzy line deduplication against a brute-force pairwise comparison."""

import re
from collections import Counter

from pyspark.sql import functions as F

from ratewright.llm import line_dedup
from ratewright.llm.line_dedup import (
    WHITESPACE,
    LineMatchConfig,
    _compute_lsh_bands,
    dedup_lines,
    remove_duplicate_lines,
)
from tests.llm.corpora import (
    components,
    make_documents,
    mutate_text,
    make_random_text,
    windows,
)


def deduplicated_texts(rows):
    """Return each row's ID and text, keeping only the first line of each near-duplicate group."""
    occurrences = {}
    for doc_id, text in rows:
        for position, line in enumerate((text or "").split("\n")):
            occurrences.setdefault(line.strip(WHITESPACE), []).append(
                (doc_id is not None, doc_id, position)
            )
    groups = components({line: windows(line, 8) for line in occurrences})
    first_occurrence = {
        line: min(occurrence for member in group for occurrence in occurrences[member])
        for line, group in groups.items()
    }

    def iter_retained_lines(doc_id, text):
        for position, raw_line in enumerate(text.split("\n")):
            if not (line := raw_line.strip(WHITESPACE)) or first_occurrence[line] == (
                doc_id is not None,
                doc_id,
                position,
            ):
                yield raw_line

    return [
        (doc_id, text and "\n".join(iter_retained_lines(doc_id, text)))
        for doc_id, text in rows
    ]


def test_keeps_one_line_per_connected_component(spark):
    shared_line = make_random_text(1, 40)
    mutation_chain = [make_random_text(2, 60)]
    long_line = make_random_text(3, 30_000)
    for step in range(5):
        mutation_chain.append(mutate_text(mutation_chain[-1], step, 2))
    rows = [
        (
            n,
            "\n".join(
                [
                    make_random_text(100 + n, 25),
                    mutate_text(shared_line, n, n % 3),
                    "",
                    "ok",
                    mutate_text(shared_line, -n, 15),
                ]
            ),
        )
        for n in range(10, 50)
    ]
    rows += [(60 - n, line) for n, line in enumerate(mutation_chain)]
    rows += [
        (70, long_line),
        (71, mutate_text(long_line, 1, 50)),
        (72, "ha " * 5000),
        (73, "ha " * 9),
        (74, "ok.\n\tok \r"),
    ]
    rows += [
        (None, f"{make_random_text(4, 9)}\n😀 {make_random_text(5, 20)}"),
        (75, f"😀 {make_random_text(5, 20)}!"),
    ]
    rows += [(1, None), (2, ""), (3, " \n\n"), rows[3]]
    actual = dedup_lines(make_documents(spark, rows)).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(
        deduplicated_texts(rows)
    )
    by_id = {row.doc_id: (row.n_lines, row.removed_lines) for row in actual}
    assert (
        by_id[10] == (5, [])
        and by_id[11] == (5, [1, 3])
        and by_id[60] == by_id[71] == by_id[73] == (1, [0])
    )


def test_detects_short_near_duplicate_lines_at_threshold(spark):
    lines = []
    for length in range(10, 41):
        # Append as many characters as possible with similarity >= 0.8. At length 10, even one drops it below 0.8.
        extended_length = length + max((length - 7) // 4, 1)
        for n in range(40):
            line = make_random_text(1000 * length + n, 20).replace(" ", "_")
            lines += [line[:length], line[:extended_length]]
    rows = list(enumerate(lines))
    expected_ids = {doc_id for doc_id, text in deduplicated_texts(rows) if not text}
    removed_ids = {
        row.doc_id
        for row in dedup_lines(make_documents(spark, rows)).collect()
        if row.removed_lines
    }
    assert len(expected_ids) == 1200 and removed_ids <= expected_ids
    assert len(removed_ids) >= 0.99 * len(expected_ids)


def test_signatures_skip_overflow_checks_and_preserve_session_ansi_mode(
    spark, configure, capsys
):
    configure("spark.sql.ansi.enabled", "true")
    configure("spark.sql.adaptive.enabled", "false")
    rows = [
        (0, 0, make_random_text(1, 40), 1),
        (1, 1, "ha " * 9, 1),
        (2, 2, "ha " * 500, 1),
    ]
    bands_df = _compute_lsh_bands(
        spark.createDataFrame(
            rows, "hash_1 long, hash_2 long, line string, copies long"
        ),
        LineMatchConfig(),
    )
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    bands_df.explain("codegen")
    generated_code = capsys.readouterr().out
    assert (
        generated_code.count("hashUnsafeBytes") > 0
        and generated_code.count("multiplyExact") == 0
    )
    bands = {row.hash_1: set(row.bands) for row in bands_df.collect()}
    assert len(bands[0]) == 10 and bands[1] == bands[2] and not bands[0] & bands[1]


def test_signature_codegen_is_bounded_and_bands_are_independent_of_row_width(
    spark, configure, capsys, monkeypatch
):
    configure("spark.sql.adaptive.enabled", "false")
    rows = [
        (length, 0, make_random_text(length, 60)[:length], 1)
        for length in range(1, 120)
    ]
    lines_df = spark.createDataFrame(
        rows, "hash_1 long, hash_2 long, line string, copies long"
    )
    bands_df = _compute_lsh_bands(lines_df, LineMatchConfig())
    bands_df.explain("codegen")
    multiplications = set(re.findall(r"expr_\d+_\d+ \* -?\d+", capsys.readouterr().out))
    assert 0 < len(multiplications) <= 1280
    monkeypatch.setattr(line_dedup, "SIGNATURE_ROW", line_dedup.SIGNATURE_ROW[:2])
    assert sorted(bands_df.collect()) == sorted(
        _compute_lsh_bands(lines_df, LineMatchConfig()).collect()
    )


def test_shingle_lists_are_complete_use_codegen_and_avoid_shuffle(spark, capsys):
    lengths = [1, 7, 8, 9, 22, 23, 24, 25, 39, 40, 500]
    rows = [
        (a, (b / 2,), make_random_text(a, 200)[:a], make_random_text(b, 200)[:b])
        for a in lengths
        for b in lengths
    ]
    pairs_df = spark.createDataFrame(
        rows, "node long, summary struct<leeway: double>, one string, other string"
    )
    shingled_df = line_dedup._shingle_lists(
        pairs_df, ["one", "other"], LineMatchConfig()
    )
    shingled_df.explain()
    plan = capsys.readouterr().out
    assert (
        "lambdafunction" not in plan
        and "Exchange" not in plan[: plan.index("Generate")]
    )

    shingles = {
        line: {line[i : i + 8] for i in range(max(len(line) - 7, 1))}
        for row in rows
        for line in row[2:]
    }
    distinct_shingles_df = spark.createDataFrame(
        sorted(set().union(*shingles.values())), "string"
    )
    hashes = dict(
        distinct_shingles_df.select(
            "value", F.xxhash64(F.encode("value", "UTF-16LE"))
        ).collect()
    )
    expected = {
        row[:2]: [{hashes[shingle] for shingle in shingles[line]} for line in row[2:]]
        for row in rows
    }
    assert {
        row[:2]: [set(row.one), set(row.other)] for row in shingled_df.collect()
    } == expected


def test_preserves_session_partition_size_settings(spark, configure):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100m")
    original_conf = spark.conf.getAll
    assert [
        row.text
        for row in dedup_lines(make_documents(spark, [(1, "a line\na line")])).collect()
    ] == ["a line"]
    assert all(
        spark.conf.getAll.get(name) == original_conf.get(name)
        for name in line_dedup.STEP_SETTINGS
    )


def test_preserves_schema_and_drops_only_documents_emptied_by_dedup(spark):
    rows = [
        (1, "first line\nfirst line\nsecond"),
        (2, "second\n\nfirst line"),
        (3, None),
        (4, ""),
    ]
    docs_df = make_documents(spark, [*rows, (5, "second\n" + "\n" * 200_000 + "last")])
    deduped_df = remove_duplicate_lines(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert {row.doc_id: (row.text, row.line) for row in deduped_df.collect()} == {
        1: ("first line\nsecond", "line"),
        3: (None, "line"),
        4: ("", "line"),
        5: ("\n" * 200_000 + "last", "line"),
    }
