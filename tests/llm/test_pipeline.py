"""End-to-end tests for the corpus pipeline, using a synthetic corpus with one test case per stage."""

import corpus_pipeline
from ratewright.sources.scratch import materialize
from tests.llm.corpora import make_documents, mutate_text, make_random_text


def write_corpus(spark, corpus_dir, docs, labels, benchmark):
    tables = {
        "documents": make_documents(spark, docs).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(benchmark, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    texts = {
        n: "BUY!! " * (n + 50) if n % 4 == 0 else make_random_text(n, n + 50)
        for n in range(80)
    }
    labels = [(n, int(n % 4 > 0)) for n in texts]
    benchmark_text = make_random_text(500, 20)
    texts[101] = texts[1]
    texts[102] = f"{mutate_text(texts[2], 1, 1)}\n{make_random_text(102, 60)}"
    # Use the same words with different line breaks so that line deduplication misses this duplicate.
    texts[103] = "\n".join(
        " ".join(texts[79].split()[start : start + 65]) for start in (0, 65)
    )
    texts[104] = (
        f"{make_random_text(104, 40)} {benchmark_text} {make_random_text(105, 30)}"
    )
    corpus_dir = write_corpus(
        spark, tmp_path, texts.items(), labels, [(1, benchmark_text)]
    )

    docs_df = original_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    remaining_ids = set(texts)
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, (set(range(0, 80, 4)), {101}, {103}, {104})
    ):
        docs_df, remaining_ids = (
            materialize(stage(spark, docs_df, corpus_dir), "stage"),
            remaining_ids - removed_ids,
        )
        assert (
            docs_df.dtypes == original_df.dtypes
            and {row.doc_id for row in docs_df.collect()} == remaining_ids
        )
    assert tuple(docs_df.filter("doc_id = 102").select("text", "n_chars").first()) == (
        make_random_text(102, 60),
        len(make_random_text(102, 60)),
    )
    assert {
        row.doc_id
        for row in corpus_pipeline.pack_sequences(spark, docs_df, corpus_dir).collect()
    } == remaining_ids


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], []))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert packed_df.isEmpty()
