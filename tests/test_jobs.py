"""Tests for batch job outputs, validation, retries and exit codes."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ratewright import Study
from ratewright.audits.profiling import source_key_checks, source_profile
from ratewright.audits.quarantine import claims_quarantine, vehicle_quarantine
from ratewright.catalog import REPORTS
from ratewright.cli import main
from ratewright.definitions import build_report_sql
from ratewright.jobs import build, landing, refresh, sampling
from ratewright.sources.schemas import SchemaError, validate_schema, source_schemas
from ratewright.sources.systems import Extract, FolderSource
from ratewright.sources.tables import is_table_complete, read_table
from tests.books import (
    make_reserve_row,
    make_coverage_row,
    make_vehicle_row,
    write_landing_tables,
)
from tests.comparing import (
    assert_same_rows,
    row_counts,
    get_file_mtimes,
    run_sql,
    fetch_sql_rows,
    collect_by_key,
)


@pytest.fixture
def source(tmp_path):
    tables = {
        "pol_vehicle": [make_vehicle_row(1)],
        "pol_cvg": [make_coverage_row(1, "PD", 100)],
        "t_loss_reserve": [make_reserve_row(1, loss_paid=7)],
    }
    return write_landing_tables(tmp_path / "source", **tables)


@pytest.fixture
def landed(tmp_path):
    return str(tmp_path / "landed")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def replace_columns(folder: str, table_name: str, **columns: pa.Array | None) -> None:
    """Replace columns of a table, or drop those given as None."""
    path = Path(folder, f"{table_name}.parquet")
    table = pq.read_table(path)
    merged = {**dict(zip(table.column_names, table.columns)), **columns}
    pq.write_table(
        pa.table(
            {name: values for name, values in merged.items() if values is not None}
        ),
        path,
    )


def write_float_months(folder: str) -> None:
    replace_columns(folder, "t_loss_reserve", acc_mo=pa.array([202102.0]))


def test_landing_allows_only_lossless_casts(spark, source, landed):
    original = read_table(spark, source, "pol_cvg").toArrow()

    def land_amount(amount: str) -> None:
        amounts = pa.array([Decimal(amount)], pa.decimal128(19, 4))
        replace_columns(
            source,
            "pol_cvg",
            veh_unit_pk=pa.array([1], pa.int32()),
            full_term_prmm_total=amounts,
        )
        landing.land_tables(spark, source, landing=landed, only=["pol_cvg"])

    land_amount("100")
    for amount in ("100.005", "10000000000"):
        with pytest.raises(SchemaError, match="pol_cvg: full_term_prmm_total"):
            land_amount(amount)
    assert read_table(spark, landed, "pol_cvg").toArrow() == original

    replace_columns(
        source, "pol_vehicle", row_xptn_dt=pa.array([datetime(2022, 1, 1, 12)])
    )
    with pytest.raises(SchemaError, match="row_xptn_dt"):
        landing.land_tables(spark, source, landing=landed, only=["pol_vehicle"])


@pytest.mark.parametrize(
    "name", ["exhibit2", "loss_triangle", "claims_quarantine", "stream_claim_features"]
)
def test_report_raises_on_missing_column(spark, source, name):
    replace_columns(source, "t_loss_reserve", prmy_acc_cause=None)
    with pytest.raises(SchemaError, match="prmy_acc_cause is missing"):
        REPORTS[name](spark, source)


@pytest.mark.parametrize("command", ["build", "refresh"])
def test_configured_lookups_are_applied_to_exhibit(
    spark, tmp_path, source, landed, output, command
):
    pq.write_table(
        pa.table({"policy": ["P1"], "area": ["North"]}), tmp_path / "regions"
    )
    settings_path = tmp_path / "settings.toml"
    path_entry = f'path = "{tmp_path}/regions"'
    settings_path.write_text(
        f'lookups.georegion = {{ {path_entry}, key = "policy", matches = "pol_num", value = "area" }}'
    )
    source_args = (
        [landed, "--policy-source", source, "--claims-source", source]
        if command == "refresh"
        else [source]
    )
    assert (
        main(
            [
                command,
                "--config",
                str(settings_path),
                "--output",
                output,
                "--landing",
                *source_args,
            ]
        )
        == 0
    )
    assert row_counts(
        read_table(spark, output, "exhibit1").select("georegion", "expcat")
    ) == {("North", None): 1}


def test_landing_overwrites_only_selected_tables(spark, source, landed):
    landing.land_tables(spark, source, landing=landed)
    vehicle_mtimes = get_file_mtimes(f"{landed}/pol_vehicle.parquet")
    report_df = landing.land_tables(spark, source, landing=landed, only=["pol_cvg"])
    assert row_counts(report_df.select("table_name", "row_count")) == {
        ("pol_cvg", 1): 5
    }
    assert get_file_mtimes(f"{landed}/pol_vehicle.parquet") == vehicle_mtimes


def test_table_mapping_supports_prefixes_and_queries(spark, source, landed):
    query = """
        WITH c AS (SELECT * FROM parquet.`{folder}/{prefix}cvg.parquet`)
        SELECT VEH_UNIT_PK, 'x' AS FINAL_BUS_SRC FROM c
    """
    extracts = {
        "pol_vehicle": Extract("{prefix}vehicle"),
        "pol_vehicleraw": Extract(query),
    }
    tables = landing.land(
        spark,
        [landing.SourceGroup("policy", FolderSource(source), extracts, "pol_")],
        landed,
    )
    assert tables["pol_vehicle"].count() == 1
    assert tables["pol_vehicleraw"].first().asDict() == {
        "veh_unit_pk": 1,
        "final_bus_src": "x",
    }


def test_landing_writes_nothing_on_type_mismatch(spark, source, landed):
    write_float_months(source)
    with pytest.raises(SchemaError, match="acc_mo is double"):
        landing.land(
            spark,
            [
                landing.policy_group(FolderSource(source)),
                landing.claims_group(FolderSource(source)),
            ],
            landed,
        )
    assert not Path(landed).exists()


def test_landing_skips_unconfigured_group_and_fails_if_no_tables_remain(
    spark, source, landed, caplog
):
    assert main(["land", "--landing", landed, "--claims-source", source]) == 0
    assert "group policy is not set" in caplog.text and is_table_complete(
        spark, landed, "t_loss_reserve"
    )
    assert (
        main(
            [
                "land",
                "--landing",
                landed,
                "--claims-source",
                source,
                "--only",
                "pol_cvg",
            ]
        )
        == 1
    )


def test_build_uses_study_coverages_and_onlevel_tables(spark, source, output):
    report_df = build.build_models(
        spark, source, Study(coverages=("PD",), onlevel_tables=()), output
    )
    counts_by_model = collect_by_key(report_df, "model", "row_count")
    assert (
        counts_by_model["accqtr_combined"] == (4,)
        and "onlevel_premium" not in counts_by_model
    )


def test_build_fails_on_type_mismatch(spark, source, output):
    write_float_months(source)
    assert main(["build", "--landing", source, "--output", output]) == 1
    assert not Path(output).exists()


def test_failed_model_blocks_downstream_models(spark, source, output):
    Path(output).mkdir()
    Path(output, "claim_features.parquet").write_text("in the way")
    with pytest.raises(FileExistsError):
        build.build_models(spark, source, output=output)
    assert is_table_complete(spark, output, "bi_limit")
    assert not any(
        is_table_complete(spark, output, name) for name in ("claim_attach", "exhibit2")
    )


def test_refresh_retries_resumes_and_reruns_fully_after_success(
    spark, source, landed, output, monkeypatch
):
    groups = [
        landing.policy_group(FolderSource(source)),
        landing.claims_group(FolderSource(source)),
    ]
    attempts = []

    def failing_build(*_):
        attempts.append("build")
        raise OSError("the disk is full")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(refresh, "store_exhibits", failing_build)
        refresh.refresh(spark, groups, landed, output, retry_seconds=0)
    assert len(attempts) == 3

    initial_mtimes = get_file_mtimes(landed)
    report = collect_by_key(
        refresh.refresh(spark, groups, landed, output),
        "table_name",
        "row_count",
        "control_total",
        "failures",
    )
    assert get_file_mtimes(landed) == initial_mtimes
    assert (report["exhibit2"], report["pol_cvg"], report["premium_bi"]) == (
        (4, 7, 0),
        (1, 100, None),
        (0, None, None),
    )

    source_args = ["--policy-source", source, "--claims-source", source]
    assert main(["refresh", "--landing", landed, "--output", output, *source_args]) == 0
    assert (
        get_file_mtimes(landed) != initial_mtimes
        and read_table(spark, output, "exhibit2").count() == 4
    )


def test_failed_claims_landing_blocks_build_but_not_policy_landing(
    spark, source, landed, output
):
    write_float_months(source)
    groups = [
        landing.policy_group(FolderSource(source)),
        landing.claims_group(FolderSource(source)),
    ]
    with pytest.raises(SchemaError):
        refresh.refresh(spark, groups, landed, output, retry_seconds=0)
    assert is_table_complete(spark, landed, "pol_vehicle") and not is_table_complete(
        spark, output, "exhibit1"
    )


def test_changed_settings_invalidate_refresh_checkpoint(spark, output):
    runs = []
    for study in (Study(), Study(), Study(loss_basis="paid")):
        refresh.RefreshCheckpoint(spark, output, repr(study), 0).run(
            "build", lambda: runs.append(study.loss_basis)
        )
    assert runs == ["incurred", "paid"]


def test_cli_writes_report(spark, source, output):
    assert (
        main(
            [
                "report",
                "quarter_slices",
                "--landing",
                source,
                "--output",
                output,
                "--first-quarter",
                "202103",
            ]
        )
        == 0
    )
    assert row_counts(read_table(spark, output, "quarter_slices").select("yyyyqt")) == {
        (202103,): 1,
        (202104,): 1,
    }


@pytest.mark.parametrize(
    ("job", "table"),
    [(vehicle_quarantine, "pol_vehicle"), (claims_quarantine, "t_loss_reserve")],
)
def test_union_of_clean_and_quarantined_rows_equals_input_after_rerun(
    spark, awkward_folder, output, job, table
):
    for _ in range(2):
        job(spark, awkward_folder, output)
    clean_df, quarantined_df = (
        read_table(spark, f"{output}/{subdir}", table)
        for subdir in ("clean", "quarantine")
    )
    assert not clean_df.isEmpty() and not quarantined_df.isEmpty()
    assert_same_rows(
        clean_df.union(quarantined_df.select(*clean_df.columns)),
        read_table(spark, awkward_folder, table),
    )


def test_sample_contains_only_complete_policies(spark, medium_folder, output):
    counts_sql = """
        -- uses: vehicle_details
        SELECT pol_num, count(*) FILTER (kind = 'vehicle') AS vehicle_rows,
               count(*) FILTER (kind = 'claim') AS claim_rows,
               count(*) FILTER (kind = 'pol_cvg') AS coverage_rows,
               count(*) FILTER (kind = 'pol_vehicleraw') AS source_rows,
               count(*) FILTER (kind LIKE 'premium%') AS premium_rows
        FROM (
            SELECT pol_num, table_name AS kind FROM vehicle_details LEFT JOIN pol_vehicle USING (veh_unit_pk)
            UNION ALL SELECT pol_num, 'vehicle' FROM pol_vehicle
            UNION ALL SELECT pol_num, 'claim' FROM t_loss_reserve
        )
        GROUP BY ALL ORDER BY ALL
    """
    sample = (
        sampling.consistent_policy_sample(spark, medium_folder, output=output)
        .orderBy("pol_num")
        .toArrow()
        .to_pylist()
    )
    policies = [
        row
        for row in fetch_sql_rows(counts_sql, medium_folder)
        if row["pol_num"] is not None and row["vehicle_rows"]
    ]
    assert abs(len(sample) - 0.05 * len(policies)) <= 1 + len(policies) ** 0.5
    assert all(row in policies for row in sample) and sample == fetch_sql_rows(
        counts_sql, output
    )
    for name, schema in source_schemas().items():
        validate_schema(name, read_table(spark, output, name), schema)
    assert sampling.consistent_policy_sample(spark, output).count() == len(sample)
    assert (
        sampling.consistent_policy_sample(spark, output, seed=2).count()
        < len(sample) / 2
    )


@pytest.mark.parametrize(
    ("report", "rows"),
    [(landing.land_tables, 60), (source_profile, 76), (source_key_checks, 10)],
)
def test_empty_tables_are_reported_with_zero_counts(spark, empty_folder, report, rows):
    result = report(spark, empty_folder).toArrow()
    assert result["row_count"].to_pylist() == [0] * rows
    assert_same_rows(result, run_sql(build_report_sql(report.__name__), empty_folder))
