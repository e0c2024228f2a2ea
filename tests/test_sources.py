"""Tests for table storage, checkpoint directories and source systems."""

from collections import Counter
from unittest.mock import MagicMock

import pytest

from ratewright.operators.joins import KeyFilter
from ratewright.sources.files import HadoopPath
from ratewright.sources.scratch import materialize, get_checkpoint_root
from ratewright.sources.systems import DatabaseSource, Extract
from ratewright.sources.tables import is_table_complete, read_table, write_table
from ratewright.sources.versioned import VersionedTable
from tests.books import make_vehicle_row, write_landing_tables
from tests.comparing import row_counts, make_dataframe, get_executed_plan
from tests.stopping import SimulatedCrash, crash_at_marker


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_dataframe(spark, "key int, value string", rows)


def test_write_table_overwrites_existing_table(spark, tmp_path, pairs):
    assert not is_table_complete(spark, str(tmp_path), "t")
    write_table(pairs((1, "a")), str(tmp_path), "t")
    assert row_counts(write_table(pairs((2, "b")), str(tmp_path), "t")) == {(2, "b"): 1}
    assert is_table_complete(spark, str(tmp_path), "t")


def test_write_table_does_not_overwrite_unmanaged_files_or_its_input(
    spark, tmp_path, pairs
):
    folder = write_landing_tables(
        tmp_path / "a folder", pol_vehicle=[make_vehicle_row(1)]
    )
    with pytest.raises(FileExistsError):
        write_table(pairs(), folder, "pol_vehicle")
    with pytest.raises(ValueError, match="input"):
        write_table(write_table(pairs((1, "a")), folder, "t"), folder, "t")
    assert (
        read_table(spark, folder, "pol_vehicle").count()
        == read_table(spark, folder, "t").count()
        == 1
    )


def test_failed_write_preserves_existing_table(spark, tmp_path, pairs):
    write_table(pairs((1, "a")), str(tmp_path), "t")
    with pytest.raises(Exception, match="broken"):
        write_table(
            spark.range(1).selectExpr("int(raise_error('broken')) AS key"),
            str(tmp_path),
            "t",
        )
    assert row_counts(read_table(spark, str(tmp_path), "t")) == {(1, "a"): 1}
    assert [path.name for path in tmp_path.iterdir()] == ["t.parquet"]


def test_remove_temporary_rejects_non_temporary_path(spark, tmp_path):
    with pytest.raises(PermissionError):
        HadoopPath(spark, str(tmp_path)).remove_temporary()


def test_materialize_writes_under_checkpoint_root(spark, pairs):
    materialized_df = materialize(pairs((1, None)), "test")
    root_uri = HadoopPath(spark, get_checkpoint_root(spark)).uri
    assert row_counts(materialized_df) == {(1, None): 1}
    assert all(
        HadoopPath(spark, file).uri.startswith(root_uri)
        for file in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    mock_spark = MagicMock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(mock_spark)


def test_batches_upsert_and_delete_idempotently(spark, tmp_path, pairs):
    table = VersionedTable(spark, str(tmp_path), ["key"])
    table.apply(pairs((1, "a"), (1, "b"), (2, "a"), (3, "a"), (None, "a")), "first")
    snapshot_df = table.read()
    table.apply(
        pairs((1, "c"), (4, "c"), (None, "c")), "second", touched=pairs((2, None))
    )
    table.apply(pairs((3, "ignored")), "second")
    assert row_counts(VersionedTable(spark, str(tmp_path), ["key"]).read()) == Counter(
        [(1, "c"), (3, "a"), (4, "c"), (None, "c")]
    )
    assert snapshot_df.count() == 5 and table.batches() == ["first", "second"]


def test_uncommitted_batch_is_not_visible(spark, tmp_path, pairs):
    table = VersionedTable(spark, str(tmp_path))
    table.apply(pairs((1, "a")), 0)
    with crash_at_marker("_commits"), pytest.raises(SimulatedCrash):
        table.apply(pairs((1, "b")), 1)
    assert row_counts(table.read()) == {(1, "a"): 1}
    table.apply(pairs((1, "b")), 1)
    assert (
        row_counts(table.read()) == {(1, "a"): 1, (1, "b"): 1}
        and len(table.superseded()) == 1
    )


def test_compaction_preserves_rows_and_batch_history(spark, tmp_path, pairs):
    table = VersionedTable(spark, str(tmp_path), ["key"], compact_after=2)
    for batch_id in range(4):
        table.apply(pairs((batch_id, "own"), (9, f"v{batch_id}")), batch_id)
    assert row_counts(table.read()) == Counter(
        [*((batch_id, "own") for batch_id in range(4)), (9, "v3")]
    )
    assert table.batches() == ["0", "1", "2", "3"] and len(table.superseded()) == 3


def test_appended_batches_use_tiered_compaction_and_key_pushdown(
    spark, tmp_path, pairs
):
    for batch_id in range(7):
        VersionedTable(spark, str(tmp_path), compact_after=2, order=["key"]).apply(
            pairs((batch_id, "a"), (9, "a")), batch_id
        )
    table = VersionedTable(spark, str(tmp_path))
    assert row_counts(table.read()) == Counter(
        [*((batch_id, "a") for batch_id in range(7)), *[(9, "a")] * 7]
    )
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 3
    assert (
        row_counts(table.read_batches([1])) == Counter([(1, "a"), (9, "a")])
        and table.read_before(5).count() == 10
    )
    assert "EqualTo(key,3)" in get_executed_plan(
        KeyFilter(pairs((3, None)), ["key"]).apply(table.read())
    )


def test_jdbc_read_is_partitioned_by_key_range():
    mock_spark = MagicMock(**{"read.load.return_value.first.return_value": (5, 900)})
    extract = Extract("  SELECT * FROM {prefix}cars", split_by="id").with_prefix("dw.")
    # The JDBC URL is fake, and no connection is opened.
    DatabaseSource("jdbc:example://warehouse.invalid", connections=4).read(
        mock_spark, extract
    )
    options = mock_spark.read.load.call_args.kwargs
    assert options["dbtable"] == "(SELECT * FROM dw.cars) source_rows"
    assert [
        options[name]
        for name in ("partitionColumn", "lowerBound", "upperBound", "numPartitions")
    ] == ["id", 5, 900, 4]


@pytest.mark.parametrize(
    ("source", "is_query"),
    [
        ("with t as (select 1) select * from t", True),
        ("selected_cars", False),
        ("withdrawn", False),
    ],
)
def test_extract_spec_distinguishes_queries_from_table_names(source, is_query):
    assert Extract(source).is_query == is_query
