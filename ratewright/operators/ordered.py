"""Ordered window computations for keys that may be too large for one task.

A window partitioned by the key alone sends all rows of a hot key to a single task. These operators
sub-partition each key into blocks of consecutive rows, then combine blocks using one row from each.
A block is defined by any expression that is non-decreasing in the sort order, such as a timestamp truncated to the hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.functions.expressions import aliased_sql


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: str, block_expr: str, amount: str
) -> DataFrame:
    """Add `running_total`, the cumulative sum per key including ties, and `key_total`."""
    block_partition = f"PARTITION BY {', '.join(keys)}, _block"
    first_rows_partition = (
        f"PARTITION BY {', '.join(keys)}, _is_head, if(_is_head, NULL, _block)"
    )
    within_block_exprs = aliased_sql(
        _within=f"sum(coalesce({amount}, 0)) OVER ({block_partition} ORDER BY {order_by})",
        _sum=f"sum(coalesce({amount}, 0)) OVER ({block_partition})",
        _is_head=f"row_number() OVER ({block_partition} ORDER BY {order_by}) = 1",
    )
    # Compute block offsets and the key total with a window over only the first row of each block.
    cross_block_exprs = aliased_sql(
        _before=f"sum(_sum) OVER ({first_rows_partition} ORDER BY _block) - _sum",
        _all=f"sum(_sum) OVER ({first_rows_partition})",
    )
    total_exprs = aliased_sql(
        running_total=f"_within + max(if(_is_head, _before, NULL)) OVER ({block_partition})",
        key_total=f"max(if(_is_head, _all, NULL)) OVER ({block_partition})",
    )
    df_with_block = df.selectExpr("*", *aliased_sql(_block=block_expr))
    return (
        df_with_block.selectExpr("*", *within_block_exprs)
        .selectExpr("*", *cross_block_exprs)
        .selectExpr(*df.columns, *total_exprs)
    )


def with_next_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block_exprs: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add `following`, a struct of `columns` from the key's next row, or null on its last row.

    `order_by` must be unique within a key, and `block_exprs` go from fine to coarse. Each level resolves
    all rows but the last of a block, which propagates the block's first row to the next level.
    """
    order_sql = ", ".join(order_by)
    result = df.selectExpr(
        "*", *aliased_sql(_head=f"struct({', '.join(columns)})")
    ).withColumn("following", F.lit(None))
    for block_expr in [*block_exprs, "NULL"]:
        # Salt resolved rows with a hash so that they do not skew their key's partition.
        partition_sql = f"{', '.join(keys)}, {block_expr}, if(following IS NULL, NULL, xxhash64({order_sql}))"
        window = f"OVER (PARTITION BY {partition_sql} ORDER BY {order_sql})"
        result = result.withColumns(
            {
                "following": F.expr(f"coalesce(following, lead(_head) {window})"),
                "_head": F.expr(f"first(_head) {window}"),
            }
        )
    return result.drop("_head")
