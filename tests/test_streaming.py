"""Tests that streaming jobs match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from ratewright.sources.versioned import VersionedTable
from ratewright.streaming import alerts, claims, exposure
from ratewright.streaming.runner import Pace
from tests.books import make_reserve_row, write_rows
from tests.comparing import collect_by_key

# Each entry is (job, source table, output table where a crash is simulated).
STREAMING_JOBS = [
    (claims.stream_claims_landing, "t_loss_reserve", "t_loss_reserve"),
    (claims.stream_claim_features, "t_loss_reserve", "totals"),
    (claims.stream_claim_attach, "t_loss_reserve", "review"),
    (claims.stream_weekly_bookings, "t_loss_reserve", "totals"),
    (exposure.stream_earned_exposure, "pol_vehicle", "totals"),
    (alerts.stream_large_loss_alerts, "t_loss_reserve", "alerts"),
]


def test_late_arriving_transaction_updates_or_retracts_alert(spark, tmp_path):
    def process_batch(batch_id: int, *rows: dict) -> dict:
        write_rows(
            tmp_path / "t_loss_reserve.parquet" / f"part-{batch_id}.parquet",
            "t_loss_reserve",
            rows,
        )
        alerts_df = alerts.stream_large_loss_alerts(
            spark, str(tmp_path), str(tmp_path / "output")
        )
        return collect_by_key(alerts_df, "clm_num", "alert_ts", "incurred_at_alert")

    march = datetime(2021, 3, 1)
    may = datetime(2021, 5, 1)
    assert process_batch(
        0,
        *(
            make_reserve_row(claim_num, trans_ts=may, loss_paid=25000)
            for claim_num in (1, 2)
        ),
    ) == {
        1: (may, 25000),
        2: (may, 25000),
    }
    assert process_batch(
        1,
        make_reserve_row(1, trans_ts=march, reserve_change=30000),
        make_reserve_row(2, trans_ts=march, recovery=1),
    ) == {1: (march, 30000)}


def test_stream_returns_empty_table_and_resumes_when_files_arrive(spark, tmp_path):
    (tmp_path / "t_loss_reserve.parquet").mkdir()
    output_dir = str(tmp_path / "output")
    assert claims.stream_weekly_bookings(spark, str(tmp_path), output_dir).isEmpty()
    write_rows(
        tmp_path / "t_loss_reserve.parquet" / "part-0.parquet",
        "t_loss_reserve",
        [make_reserve_row(1)],
    )
    assert claims.stream_weekly_bookings(spark, str(tmp_path), output_dir).count() == 7


def test_running_stream_processes_new_files_until_stopped(spark, tmp_path):
    output_dir = str(tmp_path / "output")
    input_dir = tmp_path / "t_loss_reserve.parquet"
    input_dir.mkdir()
    totals_table = VersionedTable(spark, f"{output_dir}/claim_features/totals")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            claims.stream_claim_features,
            spark,
            str(tmp_path),
            output=output_dir,
            pace=Pace(interval="1 second"),
        )
        try:
            for batch_id in range(2):
                # Move each file into place atomically so the stream never reads a partial file.
                write_rows(
                    tmp_path / "unfinished",
                    "t_loss_reserve",
                    [make_reserve_row(1, loss_paid=10)],
                )
                (tmp_path / "unfinished").rename(input_dir / f"part-{batch_id}.parquet")
                deadline = time.monotonic() + 120
                while not totals_table.has(batch_id):
                    assert not future.done() and time.monotonic() < deadline
                    time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_by_key(future.result(), "clm_num", "paid_loss") == {1: (20,)}
