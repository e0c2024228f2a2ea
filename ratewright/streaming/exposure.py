"""A streaming job on the vehicle rows of the policy warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.amounts import publish
from ratewright.functions.expressions import aliased_columns
from ratewright.plans.quarterly import slice_by_quarter
from ratewright.plans.vehicles import get_earning_vehicles
from ratewright.sources.schemas import VEHICLE_TABLE
from ratewright.streaming.runner import CATCH_UP_TRIGGER, Pace, StreamJob
from ratewright.study import STUDY, Study


def stream_earned_exposure(
    spark: SparkSession,
    folder: str,
    study: Study = STUDY,
    output: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Incrementally aggregate exposure by quarter and territory. Unlike in the exhibits, a vehicle counts once."""
    job = StreamJob(spark, "earned_exposure", output, pace)
    slices_df = slice_by_quarter(
        get_earning_vehicles(job.read(folder, VEHICLE_TABLE), study), study
    )
    keys = ["yyyyqt", "terrty_cd"]
    totals_df = slices_df.groupBy(*keys).agg(
        *aliased_columns(
            vehicles="count(*)",
            vehicle_days="sum(days)",
            ticks_ee="sum(coalesce(ticks_ee, 0))",
        )
    )
    return job.keep_current(publish(totals_df), keys)
