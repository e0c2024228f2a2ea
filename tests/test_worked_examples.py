"""Tests that reports on a small book of business match hand-calculated values.

The four quarters of 2021 earn 0.2466, 0.2493, 0.2521 and 0.2521 car-years, so a full year sums to 1.0001.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pytest

from ratewright.catalog import REPORTS
from tests.books import (
    make_reserve_row,
    make_coverage_row,
    make_vehicle_row,
    write_landing_tables,
)

YEAR, FIRST_QUARTER = 1.0001, 0.2466
ONE_CLAIM_CREDIBILITY = (1 / 1082) ** 0.5
LINK_RATIO = (150 + 30000 + 40) / (100 + 30000 + 40)

# Each case is (report name, filter matching exactly one row, expected column values).
CASES = [
    (
        "loss_ratio_by_quarter",
        "yyyyqt = 202101 AND cvg = 'PD'",
        {"ee": 0.4932, "severity": 150, "loss_ratio": 150 / 246.6},
    ),
    (
        "one_way_relativities",
        "attribute = 'terr' AND attribute_value = '101' AND cvg = 'PD'",
        {
            "ee": 2 * YEAR,
            "ep": 900 * YEAR,
            "frequency_relativity": 0.75,
            "loss_ratio_relativity": 250 / 30150,
        },
    ),
    (
        "loss_ratio_cube",
        "rolled_up = 15",
        {"terms": 3, "ep": 1520 * YEAR, "loss": 30150, "rpt_cnt": 2},
    ),
    (
        "rolling_year_trend",
        "cvg = 'PD' AND terr = '102' AND yyyyqt = 202202",
        {"ee": 0.5042, "pure_premium": 30000 / 0.5042},
    ),
    (
        "agency_scorecard",
        "accident_year = 2021 AND agency = 'Alder'",
        {"ep_share": 400 / 1020, "loss_ratio_rank": 2},
    ),
    (
        "territory_credibility",
        "cvg = 'PD' AND terr = '102'",
        {
            "credibility": ONE_CLAIM_CREDIBILITY,
            "territory_pure_premium": (
                ONE_CLAIM_CREDIBILITY * 30000 + (1 - ONE_CLAIM_CREDIBILITY) * 10050
            )
            / YEAR,
        },
    ),
    (
        "frequency_mix_shift",
        "attribute = 'terr' AND cvg = 'PD' AND accident_year = 2022",
        {
            "prior_frequency": 1 / YEAR,
            "frequency": 0,
            "mix_effect": -0.25 / YEAR,
            "experience_effect": -0.75 / YEAR,
        },
    ),
    (
        "loss_triangle",
        "yyyyqt = 202101 AND dev_lag = 0",
        {"paid": 0, "incurred": 100, "claims": 1},
    ),
    (
        "chain_ladder_ultimates",
        "yyyyqt = 202502",
        {"latest_lag": 0, "to_ultimate": LINK_RATIO, "ultimate_loss": 60 * LINK_RATIO},
    ),
    (
        "cape_cod_ultimates",
        "yyyyqt = 202502",
        {"loss": 60, "expected_loss_ratio": 30250 / (500 * YEAR)},
    ),
    (
        "open_reserves_by_quarter",
        "clm_num = 1",
        {"yyyyqt": 202101, "open_reserve": 100, "paid_to_date": 0},
    ),
    ("largest_claims", "clm_num = 1", {"loss_rank": 2, "loss_share": 150 / 30150}),
    (
        "loss_layers",
        "accident_year = 2021 AND loss_limit = 10000",
        {
            "features_over": 1,
            "capped_loss": 10150,
            "excess_loss": 20000,
            "limit_factor": 10150 / 25150,
        },
    ),
    (
        "catastrophe_days",
        "is_catastrophe",
        {"event_start": date(2019, 9, 1), "features": 3, "prior_features": 0},
    ),
    (
        "catastrophe_load",
        "loss_year = 2019",
        {"events": 1, "catastrophe_loss": 90, "ordinary_loss": 10, "load_factor": 10},
    ),
    (
        "daily_in_force",
        "as_of_dt = '2022-01-01'",
        {"vehicles": 0, "policies": 0, "started": 0, "ended": 2},
    ),
    (
        "monthly_premium_roll_forward",
        "month_start = '2022-01-01'",
        {
            "ee": 21 / 365,
            "written": 500,
            "earned": 500 * 21 / 365,
            "unearned": 500 * 344 / 365,
        },
    ),
    (
        "term_renewals",
        "renewed",
        {
            "pol_pk": 1,
            "premium": 400,
            "next_pol_pk": 2,
            "next_premium": 500,
            "gap_days": 10,
        },
    ),
    (
        "coverage_spells",
        "spell_no = 2",
        {"pol_num": "P1", "start_dt": date(2022, 1, 11), "lapse_days": 10},
    ),
    (
        "prior_claims_at_term_start",
        "pol_pk = 2",
        {"prior_claims": 2, "prior_paid": 190, "days_since_loss": 6},
    ),
    (
        "unattached_claims",
        "pol_num = 'P1'",
        {"reason": "outside_cover", "last_pol_pk": 1, "days_since_cover": 4},
    ),
    (
        "loss_reconciliation",
        "accident_year = 2022",
        {"scoped": 40, "unattached": 40, "in_exhibit": 0},
    ),
    (
        "exposure_reconciliation",
        "pol_pk = 3",
        {"ee_term": 1, "ee_quarters": YEAR, "ee_rounding": -0.0001},
    ),
    (
        "premium_reconciliation",
        "term_year = 2021",
        {
            "charged": 1032,
            "not_bearing": 7,
            "excluded": 5,
            "earnable": 1020,
            "earned": 1020 * YEAR,
            "repeated": 0,
        },
    ),
    (
        "onlevel_gap_estimate",
        "yyyyqt = 202101 AND cvg = 'PD'",
        {
            "gap_vehicles": 1,
            "gap_olep": 750 * FIRST_QUARTER,
            "completed_loss_ratio": 150 / (1250 * FIRST_QUARTER),
        },
    ),
    (
        "unmapped_codes",
        "column_name = 'cvg_cd'",
        {"code": "RENTAL", "row_count": 1, "row_share": 1 / 7},
    ),
    (
        "vehicles_in_force_at_loss",
        "clm_num = 2",
        {"vehicles": 1, "full_cvg_vehicles": 0, "first_veh_unit_pk": 3},
    ),
    (
        "pivot_wide",
        "clm_num = 4",
        {"inc_loss_pd": 560, "paid_loss_pd": 500, "inc_loss_bi": None},
    ),
    ("exposure_by_quarter", "yyyyqt = 202201", {"slices": 1, "ee": 0.2192}),
    (
        "exhibit_added_coverage",
        "yyyyqt = 202101 AND cvg = 'RENTAL'",
        {"ee": FIRST_QUARTER, "ep": 20 * FIRST_QUARTER},
    ),
    (
        "exhibit_by_vehicle_class",
        "pol_pk = 3 AND yyyyqt = 202103",
        {"vehicle_days": 92, "ep": 620 * 0.2521, "loss": 30000},
    ),
    (
        "exhibit_paid_rerun",
        "pol_pk = 3 AND yyyyqt = 202103",
        {"ee_pd": 0.2521, "loss_pd": 30000},
    ),
    (
        "exhibit1_with_claims",
        "pol_pk = 1",
        {"ee_total": 1, "rpt_cnt_pd": 1, "loss_pol": 150, "loss_coll": 0},
    ),
    (
        "exhibit2_corrected",
        "pol_pk = 1 AND yyyyqt = 202101",
        {"olep_pd": 500 * FIRST_QUARTER, "loss_pd": 150},
    ),
]


@pytest.fixture(scope="module")
def picked_rows(spark, tmp_path_factory):
    """Yield futures of each case's filtered rows, keyed by report name. Reports run concurrently to reduce test time."""
    first_policy = {"co_cd": "PSIA", "agcy_name": "Alder", "terrty_cd": "101"}
    second_policy = {
        "co_cd": "PSIA",
        "agcy_name": "Birch",
        "terrty_cd": "102",
        "pol_num": "P2",
    }
    hail_claim = {"pol_num": "P9", "peril_desc": "HAIL", "cvg_cd": "COMP"}
    landing_dir = write_landing_tables(
        tmp_path_factory.mktemp("worked"),
        pol_vehicle=[
            make_vehicle_row(1, **first_policy),
            make_vehicle_row(2, "2022-01-11", "2023-01-11", pol_pk=2, **first_policy),
            make_vehicle_row(3, pol_pk=3, **second_policy),
        ],
        pol_cvg=[
            *(
                make_coverage_row(key, "PD", amount)
                for key, amount in {1: 400, 2: 500, 3: 600, 99: 11}.items()
            ),
            make_coverage_row(3, "RENTAL", 20),
            make_coverage_row(1, "YANKEE_FEE", 5),
            make_coverage_row(1, "PD", 7, cntrbt_to_prmm_flg="N"),
        ],
        premium_pd=[{"veh_unit_pk": 1, "totprem": 500}],
        t_loss_reserve=[
            make_reserve_row(1, reserve_change=100),
            make_reserve_row(
                1, trans_ts="2021-05-01 09:00:00", loss_paid=150, reserve_change=-100
            ),
            make_reserve_row(2, "2021-08-01", pol_num="P2", loss_paid=30000),
            make_reserve_row(3, "2022-01-05", loss_paid=40),
            make_reserve_row(4, "2025-05-01", pol_num="P9", reserve_change=60),
            make_reserve_row(
                4,
                "2025-05-01",
                pol_num="P9",
                trans_ts="2025-07-20 09:00:00",
                loss_paid=500,
            ),
            make_reserve_row(5, "2019-02-01", loss_paid=10, **hail_claim),
            *(
                make_reserve_row(claim_number, "2019-09-01", loss_paid=30, **hail_claim)
                for claim_number in (6, 7, 8)
            ),
        ],
    )

    def collect_report_rows(name, condition):
        return REPORTS[name](spark, landing_dir).filter(condition).collect()

    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        name: pool.submit(collect_report_rows, name, condition)
        for name, condition, _ in CASES
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("name", "expected"),
    [pytest.param(name, expected, id=name) for name, _, expected in CASES],
)
def test_report_matches_hand_calculated_values(picked_rows, name, expected):
    (row,) = picked_rows[name].result()
    for column, value in expected.items():
        if isinstance(row[column], Decimal | float):
            assert float(row[column]) == pytest.approx(
                value, rel=1e-9, abs=1e-9
            ), column
        else:
            assert row[column] == value, column
