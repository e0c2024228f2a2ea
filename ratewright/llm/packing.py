"""Pack document pieces into as few fixed-length training sequences as possible.

The whole corpus is treated as one bin packing problem. Only the length histogram is collected to the driver.
The resulting plan maps the n-th piece of each length to a slot, and Spark ranks the pieces and joins them to it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewright.llm.linear_grouping import BinLayout, plan_bins
from ratewright.sources.scratch import materialize

SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add `sequence_id` and `offset` to rows that have a `length`, replacing any existing columns with those names.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Every row is placed exactly once,
    including duplicates. Raises ValueError if a length is null or outside the range 1 to `capacity`.
    """
    spark = pieces.sparkSession
    n_shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces_with_ids = pieces.drop("sequence_id", "offset").select(
        F.col("length").cast("long"),
        F.struct("*").alias("row"),
        F.monotonically_increasing_id().alias("number"),
    )
    # Materialize the generated ids so that a task retry cannot change where a piece is placed.
    sharded = materialize(pieces_with_ids, "pieces").withColumn(
        "shard", F.pmod(F.xxhash64("number"), F.lit(n_shards))
    )

    # Rank within shards to avoid skew: a single length, such as `capacity`, may account for most rows.
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - F.col("count")
    shard_counts = materialize(
        sharded.groupBy("length", "shard").count().withColumn("before", rank_offset),
        "piece-counts",
    )
    histogram = {
        length or 0: total
        for length, total in shard_counts.groupBy("length").sum("count").collect()
    }
    rank = (
        F.col("before")
        + F.row_number().over(Window.partitionBy("length", "shard").orderBy("number"))
        - 1
    )
    ranked = sharded.join(shard_counts, ["length", "shard"]).withColumn("rank", rank)

    # The plan is safe to broadcast because its size depends only on the capacity.
    schema = pa.schema([(name, pa.int64()) for name in SLOT_COLUMNS])
    slots = [
        dict(zip(SLOT_COLUMNS, slot))
        for slot in _iter_slots(plan_bins(histogram, capacity))
    ]
    return (
        ranked.join(
            F.broadcast(spark.createDataFrame(pa.Table.from_pylist(slots, schema))),
            "length",
        )
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's concatenated token `ids`, total `length`, and its pieces' `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces, F.sum("length").alias("length"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (head, ids) -> concat(head, ids)) AS ids",
            "length",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _iter_slots(layouts: list[BinLayout]) -> Iterator[tuple[int, ...]]:
    """Yield a SLOT_COLUMNS tuple for each length in each layout, giving the range of piece ranks assigned to it."""
    next_rank, sequence_id = Counter(), 0
    for pieces, copies in layouts:
        offset = 0
        for length, count in pieces.items():
            yield length, next_rank[length], next_rank[
                length
            ] + count * copies, count, sequence_id, offset
            next_rank[length] += count * copies
            offset += length * count
        sequence_id += copies
