"""Queries that run the LLM data operators with production parameters on the tables in a directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.llm.boosting import Forest
from ratewright.llm.decontamination import contamination_report
from ratewright.llm.documents import in_fold
from ratewright.llm.html_extraction import extract_main_text
from ratewright.llm.identifiers import IDENTIFIER_PATTERNS
from ratewright.llm.language_model import score_documents
from ratewright.llm.licenses import scan_licenses
from ratewright.llm.line_dedup import dedup_lines
from ratewright.llm.near_duplicates import find_near_duplicate_groups
from ratewright.llm.neighbours import nearest_neighbours
from ratewright.llm.packing import pack_pieces
from ratewright.llm.personal_data import find_personal_data
from ratewright.llm.quality import classify_quality, train_quality_model
from ratewright.llm.tokenizing import tokenize_into_pieces, resolve_tokenizer_path
from ratewright.sources.tables import read_table

# (held-out fold, number of folds) for each model.
LANGUAGE_MODEL_FOLD = (2, 7)
QUALITY_FOLD = (2, 4)

SEQUENCE_LENGTH = 2048
QUERY_EVERY, NEIGHBOURS = 20, 20


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's lines that are exact or near duplicates of an earlier line in the corpus."""
    deduped_df = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduped_df.select(
        "doc_id",
        "text",
        "n_lines",
        F.size("removed_lines").cast("long").alias("n_removed"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of common license names, all detected licenses and the best match score per document."""
    matches_df = scan_licenses(read_table(spark, data_dir, "documents"))
    return matches_df.withColumn(
        "names", F.expr("filter(matches, found -> found.is_name)")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(names)) AS n_base",
        "array_min(names.start) AS first_word",
        "array_max(names.start) AS last_word",
        "array_join(array_sort(array_distinct(names.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.score), 0D) AS score",
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item."""
    return contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under word and byte models trained on six of seven folds."""
    return score_documents(
        read_table(spark, data_dir, "documents"), in_fold(*LANGUAGE_MODEL_FOLD)
    )


def quality_model(docs: DataFrame, data_dir: str) -> Forest:
    """Train the quality classifier on the labels in `data_dir`, excluding the held-out fold."""
    return train_quality_model(
        docs,
        read_table(docs.sparkSession, data_dir, "labels").filter(
            ~in_fold(*QUALITY_FOLD)
        ),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, prediction and whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scores_df = classify_quality(docs, quality_model(docs, data_dir))
    return scores_df.select(
        "doc_id", in_fold(*QUALITY_FOLD).alias("held_out"), "score", "predicted"
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its group of exact and near duplicates."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's structured identifiers, along with all its PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    identifier_kinds = [pattern.kind for pattern in IDENTIFIER_PATTERNS]
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in identifier_kinds
        ),
        F.sha2(format_spans(filter_spans(*identifier_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def packed_pieces(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return each document piece's position in a training sequence, with its token ids replaced by a checksum."""
    pieces = tokenize_into_pieces(
        docs, tokenizer_path or resolve_tokenizer_path(), SEQUENCE_LENGTH
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into training sequences."""
    return packed_pieces(read_table(spark, data_dir, "documents"))


def inner_product_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each vector whose id is a multiple of 20, excluding the vector itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), vectors, NEIGHBOURS
    )
