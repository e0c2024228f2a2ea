"""Tests that task counts scale with table size and that queries avoid unnecessary shuffling."""

import re

import pytest

from ratewright.analytics.loss_ratios import loss_ratio_cube
from ratewright.audits.profiling import source_key_checks
from ratewright.audits.terms import attribute_conflicts
from ratewright.incremental.exhibit_updates import QuarterExhibit, TermExhibit
from ratewright.jobs import build
from ratewright.operators import compare, sizing
from ratewright.operators.joins import HOT_KEY_ROWS_SETTING
from ratewright.plans.attributes import ATTRIBUTES
from ratewright.plans.book import ROWS_PER_VEHICLE, Book
from ratewright.plans.enrichment import Lookup
from ratewright.plans.models import onlevel_long
from ratewright.plans.vehicles import PERIOD_KEYS
from ratewright.sources.tables import write_table
from ratewright.sources.versioned import VersionedTable
from ratewright.study import STUDY
from tests.books import make_vehicle_row, write_landing_tables
from tests.comparing import row_counts, make_dataframe, get_executed_plan

NUM_VEHICLES = 600


@pytest.fixture(scope="module")
def fleet(tmp_path_factory):
    vehicle_rows = [
        make_vehicle_row(key, pol_pk=key // 2) for key in range(NUM_VEHICLES)
    ]
    premium_rows = [{"veh_unit_pk": key, "totprem": 5} for key in range(NUM_VEHICLES)]
    return write_landing_tables(
        tmp_path_factory.mktemp("fleet"),
        pol_vehicle=vehicle_rows,
        premium_bi=premium_rows,
    )


@pytest.fixture
def one_row_per_task(configure):
    configure(sizing.TASK_ROWS_SETTING, "1")


def get_fixed_partition_counts(df, key: str) -> list[int]:
    """Return the partition count of each shuffle on `key` that Spark cannot coalesce."""
    return list(
        map(
            int,
            re.findall(
                rf"hashpartitioning\({key}#\d+L, (\d+)\), REPARTITION_BY_NUM",
                get_executed_plan(df),
            ),
        )
    )


def test_overlapping_overrides_restore_config_and_keep_smaller_task_sizes(
    spark, configure
):
    configure(sizing.TASK_BYTES_SETTINGS[0], "64k")
    original_conf = spark.conf.getAll
    first_override = sizing.override_task_sizes(spark, 10)
    second_override = sizing.override_task_sizes(spark, 500_000_000)
    first_override.__enter__()
    with second_override:
        first_override.__exit__(None, None, None)
        assert [spark.conf.get(name) for name in sizing.TASK_BYTES_SETTINGS] == [
            "65536",
            str(sizing.TASK_BYTES),
        ]
        assert spark.conf.get(sizing.INITIAL_PARTITIONS_SETTING) == "500"
    assert spark.conf.getAll == original_conf


def test_unchanged_rows_are_pruned_before_cell_diff(spark, monkeypatch):
    unchanged_rows = [(key, 1, 2) for key in [None, *range(10, 200)]]
    old_df = make_dataframe(
        spark,
        "key int, a int, b int",
        [*unchanged_rows, (1, None, 5), (2, 0, 0), (2, 0, 0), (3, 0, 0)],
    )
    new_df = make_dataframe(
        spark,
        "key bigint, a bigint, b bigint",
        [*unchanged_rows, (1, 5, None), (4, 0, 0)],
    )
    remaining_key_counts = [
        row_counts(df.select("key"))
        for df in compare.prune_unchanged_rows(old_df, new_df, ["key"])
    ]
    assert remaining_key_counts == [{(1,): 1, (2,): 2, (3,): 1}, {(1,): 1, (4,): 1}]

    monkeypatch.setattr(compare, "BITMAP_WORDS", 1)
    diff_df = compare.diff_cells(old_df, new_df, ["key"]).select("key", "change_type")
    assert row_counts(diff_df) == {
        (1, "changed"): 2,
        (2, "repeated"): 1,
        (3, "removed"): 1,
        (4, "added"): 1,
    }


@pytest.mark.parametrize("hot", ["NULL", "7"])
def test_hot_keys_are_aggregated_separately_with_same_result(spark, configure, hot):
    configure(HOT_KEY_ROWS_SETTING, "200")
    skewed_df = spark.range(4000).selectExpr(
        f"if(id % 2 = 0, {hot}, nullif(id, 1)) AS key"
    )
    counts_df = sizing.reduce_by_key(
        skewed_df, "key", lambda df: df.groupBy("key").count()
    )
    assert "Union" in get_executed_plan(counts_df) and row_counts(
        counts_df
    ) == row_counts(skewed_df.groupBy("key").count())


def test_key_check_partitions_scale_with_total_source_rows(
    spark, fleet, one_row_per_task
):
    assert get_fixed_partition_counts(
        source_key_checks(spark, fleet), "veh_unit_pk"
    ) == [3 * 2 * NUM_VEHICLES]


def test_models_use_zstd_and_report_exact_distinct_key_counts(spark, tmp_path):
    keys = [None, 0, 0, 63, 64, -1, -64, -65, 2**63 - 1, -(2**63)]
    input_df = make_dataframe(
        spark, "veh_unit_pk bigint, pol_pk bigint", [(key, None) for key in keys]
    )
    stored_df = write_table(input_df, str(tmp_path), "both")
    assert all(file.endswith(".zstd.parquet") for file in stored_df.inputFiles())
    summary_df = build.describe_models(
        spark,
        {"both": stored_df, "empty": stored_df.limit(0), "neither": spark.range(3)},
    )
    assert "Expand" not in get_executed_plan(summary_df)
    assert set(row_counts(summary_df)) == {
        ("both", 10, 8, 0),
        ("empty", 0, 0, 0),
        ("neither", 3, None, None),
    }


def test_large_vehicle_lookup_does_not_reshuffle_vehicles(spark, fleet, as_if_large):
    stacking_lookup = Lookup(
        make_dataframe(
            spark, "veh_unit_pk bigint, uim_stack string", [(1, "A"), (2, "B")]
        ),
        ["veh_unit_pk"],
    )
    baseline_plan, enriched_plan = (
        get_executed_plan(Book(spark, fleet, lookups=lookups).period_totals)
        for lookups in ([], [stacking_lookup])
    )
    assert enriched_plan.count("Exchange") == baseline_plan.count("Exchange") + 1


@pytest.fixture
def partitions_of_batches(spark, monkeypatch, configure):
    """Record the initial shuffle partition count for each versioned table batch, at 50 vehicles per task."""
    configure(sizing.TASK_ROWS_SETTING, str(50 * ROWS_PER_VEHICLE))
    partition_counts = []
    original_apply = VersionedTable.apply

    def spy_apply(*args, **kwargs):
        partition_counts.append(spark.conf.get(sizing.INITIAL_PARTITIONS_SETTING, None))
        original_apply(*args, **kwargs)

    monkeypatch.setattr(VersionedTable, "apply", spy_apply)
    return partition_counts


def test_restatement_partitions_scale_with_vehicle_count(
    spark, fleet, tmp_path, partitions_of_batches
):
    QuarterExhibit(spark, str(tmp_path)).restate(
        Book(spark, fleet, STUDY.without_onlevel()), "first", 202103
    )
    assert partitions_of_batches == ["12"]


def test_load_and_merge_partitions_scale_with_vehicle_count(
    spark, fleet, tmp_path, partitions_of_batches
):
    book = Book(spark, fleet, STUDY.without_onlevel())
    exhibit = TermExhibit(spark, str(tmp_path))
    exhibit.load(
        book.variant(pol_vehicle=book.table("pol_vehicle").filter("veh_unit_pk < 500"))
    )
    exhibit.catch_up(book)
    assert (
        partitions_of_batches == ["10", "10", "12", "12"]
        and exhibit.table.read().count() == NUM_VEHICLES // 2
    )


def test_cube_sizes_premium_and_claim_partitions_by_vehicle_quarters(
    spark, fleet, one_row_per_task
):
    assert (
        get_fixed_partition_counts(loss_ratio_cube(spark, fleet), "pol_pk")
        == [ROWS_PER_VEHICLE * NUM_VEHICLES] * 2
    )


def test_vehicles_are_shuffled_once_before_unpivoting_attributes(
    spark, fleet, one_row_per_task
):
    conflicts_df = attribute_conflicts(spark, fleet)
    assert (
        get_fixed_partition_counts(conflicts_df, "pol_pk") == [12 * NUM_VEHICLES]
        and get_executed_plan(conflicts_df).count("Exchange") == 1
    )


def test_onlevel_rows_are_aggregated_only_after_repartitioning(
    spark, fleet, one_row_per_task
):
    onlevel_df = onlevel_long(spark, fleet)
    assert get_fixed_partition_counts(onlevel_df, "veh_unit_pk") == [NUM_VEHICLES]
    assert "Aggregate" not in get_executed_plan(onlevel_df).partition("Exchange")[2]
