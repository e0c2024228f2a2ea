"""Tests for model business rules, using datasets small enough to verify by hand."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from ratewright import Book, Lookup, OnLevelTable, Study
from ratewright.analytics.development import loss_triangle, rate_indication
from ratewright.audits.parity import parity_differences, parity_summary
from ratewright.audits.reconciliation import loss_reconciliation
from ratewright.plans import attachment, models, variants
from ratewright.sources.scratch import materialize
from tests.books import (
    make_reserve_row,
    make_coverage_row,
    make_vehicle_row,
    write_landing_tables,
)
from tests.comparing import (
    assert_same_rows,
    row_counts,
    make_dataframe,
    get_executed_plan,
    collect_by_key,
)


@pytest.fixture(scope="module")
def two_cars(tmp_path_factory):
    """Write landing tables for a 2021 policy term with two vehicles and one claim in August.

    The first vehicle has two business source rows; the second is added on 1 July.
    """
    return write_landing_tables(
        tmp_path_factory.mktemp("two-cars"),
        pol_vehicle=[
            make_vehicle_row(
                1,
                terrty_cd="101",
                agcy_name="Alder",
                grgng_zip_cd="07001",
                drv_veh_combo="DV1D1",
            ),
            make_vehicle_row(
                2,
                "2021-07-01",
                cur_term_eff_dt="2021-01-01",
                terrty_cd="140",
                agcy_name="Birch",
                drv_veh_combo="DV2D1",
            ),
        ],
        pol_cvg=[
            make_coverage_row(1, "PD", 365),
            make_coverage_row(2, "PD", 730),
            make_coverage_row(2, "COLL", 100),
        ],
        pol_vehicleraw=[
            {"veh_unit_pk": 1, "final_bus_src": source}
            for source in ("Agency", "eSales")
        ],
        premium_pd=[{"veh_unit_pk": 1, "totprem": "400.01"}],
        t_loss_reserve=[
            make_reserve_row(1, "2021-08-01", loss_paid=100, reserve_change=50)
        ],
    )


def test_exhibit1_has_one_row_per_coverage_period(spark, two_cars):
    exhibit_df = models.exhibit1(spark, two_cars)
    first, second = exhibit_df.orderBy("pol_state_eff_dt").collect()
    assert len(exhibit_df.columns) == 61 and exhibit_df.columns[-2:] == [
        "loss_pol",
        "georegion",
    ]
    assert (first.ee_total, first.ee_coll, first.ep_pd, first.olep_pd) == (
        2,
        None,
        730,
        Decimal("800.02"),
    )
    assert (second.ee_total, second.ee_coll, second.olep_pd) == (
        Decimal("0.50411"),
        Decimal("0.50411"),
        None,
    )
    assert [(row.agency, row.ppa_cnt, row.terr) for row in (first, second)] == [
        ("eSales", 3, "101"),
        ("Birch", 3, "101"),
    ]


def test_exhibit2_counts_claim_once_per_coverage_period(spark, two_cars):
    exhibit_df = models.exhibit2(spark, two_cars)
    rows_by_quarter = {row.yyyyqt: row for row in exhibit_df.collect()}
    assert len(exhibit_df.columns) == 75 and sorted(rows_by_quarter) == [
        202101,
        202102,
        202103,
        202104,
    ]
    assert exhibit_df.columns[:8] == [
        "pol_pk",
        "yyyyqt",
        "ee_bi",
        "ep_bi",
        "olep_bi",
        "loss_bi",
        "rpt_cnt_bi",
        "rptxcwop_bi",
    ]
    assert exhibit_df.columns[49:54] == [
        "end_dt",
        "agency",
        "ho_companion",
        "homeowner",
        "bi_lmt",
    ]
    q3_row = rows_by_quarter[202103]
    assert (q3_row.ee_pd, q3_row.ee_bi, q3_row.olep_pd) == (
        Decimal("0.7563"),
        0,
        Decimal("201.685042"),
    )
    assert (q3_row.rpt_cnt_pd, q3_row.loss_pd, q3_row.singlemulticar) == (
        2,
        300,
        "SINGLE",
    )
    assert (rows_by_quarter[202101].rpt_cnt_pd, rows_by_quarter[202101].loss_pd) == (
        0,
        0,
    )


def test_claim_attach_once_reports_overcounted_loss(spark, two_cars):
    row = attachment.claim_attach_once(spark, two_cars).first()
    assert (row.pol_pk, row.periods, row.terms, row.overcounted_loss) == (1, 2, 1, 150)


def test_coverages_and_onlevel_tables_are_configurable(spark, two_cars):
    study = Study(
        coverages=("COLL",),
        onlevel_tables=(OnLevelTable("premium_pd", "totprem", "COLL"),),
    )
    premium_df = models.accqtr_premium(spark, two_cars, study).filter("yyyyqt = 202103")
    assert collect_by_key(premium_df, "cvg", "ee", "olep") == {
        "COLL": (Decimal("0.2521"), Decimal("201.685042"))
    }


def test_lookups_fill_placeholder_columns_without_duplicating_rows(spark, two_cars):
    regions_df = make_dataframe(
        spark,
        "grgng_zip_cd string, georegion string",
        [("07001", "North"), ("07001", "East"), (None, "None")],
    )
    categories_df = make_dataframe(
        spark, "terrty_cd string, expcat string", [("101", "A"), ("140", "B")]
    )
    stacking_df = make_dataframe(
        spark, "veh_unit_pk bigint, uim_stack string", [(1, ""), (2, "Stacked")]
    )
    lookups = [
        Lookup(regions_df, ["grgng_zip_cd"]),
        Lookup(categories_df, ["terrty_cd"], from_anchor=True),
        Lookup(stacking_df, ["veh_unit_pk"]),
    ]
    exhibit_df = Book(
        spark, two_cars, Study().without_onlevel(), lookups=lookups
    ).exhibit1
    assert collect_by_key(
        exhibit_df, "agency", "georegion", "expcat", "uim_stack", "ppa_cnt"
    ) == {
        "eSales": ("North", "A", "No Coverage", 3),
        "Birch": (None, "A", "Stacked", 3),
    }


def test_parity_reports_only_differences_above_tolerance(spark, two_cars):
    book = Book(spark, two_cars).folded()
    assert parity_summary(book, {"exhibit1": book.exhibit1}).isEmpty()
    legacy_df = book.exhibit2.filter("yyyyqt > 202101").selectExpr(
        "* EXCEPT (ep_pd, loss_pd)",
        "round(ep_pd, 3) AS EP_PD",
        "loss_pd / 2 AS LOSS_PD",
    )
    diff_df = parity_differences(book, "exhibit2", legacy_df).select(
        "yyyyqt", "change_type", "column_name", "difference"
    )
    assert row_counts(diff_df) == Counter(
        [(202101, "added", None, None), (202103, "changed", "loss_pd", 150.0)]
    )
    with pytest.raises(ValueError, match="terr"):
        parity_differences(book, "exhibit2", legacy_df.drop("terr"))


def test_parity_detects_duplicate_rows_and_one_day_exposure_difference(spark, two_cars):
    book = Book(spark, two_cars)
    book.exhibit2 = materialize(book.exhibit2, "exhibit")
    duplicated_df = book.exhibit2.union(book.exhibit2)
    shifted_df = book.exhibit2.selectExpr("* EXCEPT (ee_pd)", "ee_pd + 0.0027 AS ee_pd")
    for legacy_df, expected in (
        (duplicated_df, {"repeated": (None, 4, 1.0)}),
        (shifted_df, {"changed": ("ee_pd", 4, 0.0027)}),
    ):
        summary_df = parity_summary(book, {"exhibit2": legacy_df})
        assert (
            collect_by_key(
                summary_df,
                "change_type",
                "column_name",
                "differences",
                "largest_difference",
            )
            == expected
        )


def test_later_valuation_date_includes_later_quarters_and_losses(spark, tmp_path):
    claims = [make_reserve_row(1, "2026-03-05", loss_paid=1000)]
    vehicles = [make_vehicle_row(1, "2025-07-01", "2026-07-01")]
    folder = write_landing_tables(
        tmp_path,
        pol_vehicle=vehicles,
        pol_cvg=[make_coverage_row(1, "PD", 9)],
        t_loss_reserve=claims,
    )
    study = Study(valuation_date=date(2026, 7, 1)).without_onlevel()
    losses = collect_by_key(models.exhibit2(spark, folder, study), "yyyyqt", "loss_pd")
    assert losses == {202503: (0,), 202504: (0,), 202601: (1000,), 202602: (0,)}
    assert collect_by_key(
        loss_triangle(spark, folder, study), "dev_lag", "incurred"
    ) == {0: (1000,), 1: (1000,)}


def test_onlevel_premium_is_null_for_added_coverage_without_table(spark, two_cars):
    premium_df = models.onlevel_premium(
        spark, two_cars, Study().with_coverage("RENTAL", ["RENTAL"])
    )
    assert row_counts(premium_df.select("olep_pd", "olep_rental", "olep_other")) == {
        (Decimal("400.01"), None, None): 1
    }


def test_vehicle_base_filters_out_of_scope_rows(spark, tmp_path):
    rows = [
        make_vehicle_row(1, "2018-01-01", "2019-01-01"),
        make_vehicle_row(2, "2018-01-01", "2018-12-31"),
        make_vehicle_row(3, row_xptn_dt=None),
        make_vehicle_row(4, "2021-01-01", "2021-01-01"),
        make_vehicle_row(5, pol_stat=None),
        make_vehicle_row(6, pol_stat="ACTIVE "),
        make_vehicle_row(7, "2026-01-01", "2027-01-01"),
    ]
    assert row_counts(
        models.vehicle_base(
            spark, write_landing_tables(tmp_path, pol_vehicle=rows)
        ).select("veh_unit_pk")
    ) == {(1,): 1, (7,): 1}


def test_claims_base_filters_out_of_scope_rows_and_maps_coverages(spark, tmp_path):
    rows = [
        make_reserve_row(1, prmy_acc_cause=None),
        make_reserve_row(2, prmy_acc_cause="rent"),
        make_reserve_row(3, void_flg="n"),
        make_reserve_row(4, "2018-12-31"),
        make_reserve_row(5, prmy_acc_cause="Rent", peril_desc="BI", cvg_cd="COLL"),
        make_reserve_row(6, void_flg="N", peril_desc="UMPD", cvg_cd="COMP"),
        make_reserve_row(7, peril_desc="UMBI", cvg_cd="RENTAL"),
        make_reserve_row(8, peril_desc=None),
    ]
    coverage_by_claim = collect_by_key(
        models.claims_base(spark, write_landing_tables(tmp_path, t_loss_reserve=rows)),
        "clm_num",
        "cvg",
    )
    assert coverage_by_claim == {
        5: ("BI",),
        6: ("COMP",),
        7: ("UM",),
        8: ("OPTIONFRILLS",),
    }


def test_premium_buckets_residual_and_exposure(spark, tmp_path):
    folder = write_landing_tables(
        tmp_path,
        pol_vehicle=[
            make_vehicle_row(1, "2020-02-29", "2020-08-29", pol_term=6),
            make_vehicle_row(2, "2019-03-01", "2099-12-31"),
            make_vehicle_row(3, pol_term=0),
        ],
        pol_cvg=[
            *(
                make_coverage_row(1, code, 100)
                for code in ("BI", "OBEL", "PIP", "ACC_FORG", None)
            ),
            make_coverage_row(1, "RENTAL", "1.25"),
            make_coverage_row(1, "BI", None),
            make_coverage_row(1, "BI", 999, cntrbt_to_prmm_flg="y"),
            make_coverage_row(2, "GLASS", "-2.50"),
            make_coverage_row(3, "BI", 100),
        ],
        premium_umbi=[{"veh_unit_pk": 1, "totprem": 10}],
        premium_umpd=[
            {"veh_unit_pk": 1, "totprem": 5},
            {"veh_unit_pk": 3, "totprem": None},
        ],
    )
    columns = (
        "ft_prmm_pip",
        "ft_prmm_total",
        "anul_prmm_bi",
        "anul_prmm_other",
        "olep_um",
        "olep_other",
        "ee",
    )
    assert collect_by_key(
        models.policy_premium(spark, folder), "veh_unit_pk", *columns
    ) == {
        1: (200, Decimal("301.25"), 200, 3, 15, -15, Decimal("0.49863")),
        2: (0, Decimal("-2.50"), 0, -3, None, None, Decimal("6.32240")),
        3: (0, 100, 0, 0, 0, 0, 1),
    }


def test_recodes_handle_unmapped_and_null_codes(spark, tmp_path):
    unmapped_row = make_vehicle_row(
        1,
        ho_lvl_typ="HO_5",
        drv_veh_combo="DV10D1",
        lps_day_ct="10,000",
        max_drv_exp_grp="vh",
    )
    folder = write_landing_tables(
        tmp_path, pol_vehicle=[unmapped_row, make_vehicle_row(2)]
    )
    assert collect_by_key(
        models.policy_attributes(spark, folder),
        "veh_unit_pk",
        "homeowner",
        "ho_companion",
        "singlemulticar",
    ) == {
        1: ("Y", "H NO discount", "SINGLE"),
        2: ("N", "H NO discount", "MULTI"),
    }
    assert collect_by_key(
        models.limit_recodes(spark, folder),
        "veh_unit_pk",
        "pri_tenure",
        "bi_lmt",
        "max_exp",
    ) == {
        1: (None, "D Low", "vh"),
        2: (None, "D Low", None),
    }


def test_policy_windows_group_null_keys_and_keep_null_territory(spark, tmp_path):
    rows = [
        make_vehicle_row(1, terrty_cd=None),
        make_vehicle_row(2, terrty_cd="101"),
        make_vehicle_row(3, pol_pk=2, terrty_cd="102"),
        make_vehicle_row(4, pol_pk=None, terrty_cd="103"),
        make_vehicle_row(5, pol_pk=None, pol_num=None),
        make_vehicle_row(6, pol_pk=9, pol_num=None),
    ]
    windows_df = models.policy_windows(
        spark, write_landing_tables(tmp_path, pol_vehicle=rows)
    )
    assert collect_by_key(
        windows_df, "veh_unit_pk", "ppa_cnt", "terr", "is_expcat_anchor"
    ) == {
        1: (2, None, 1),
        2: (2, None, 1),
        3: (1, "102", 0),
        4: (2, "103", 0),
        5: (2, "103", 0),
        6: (1, None, 1),
    }


def test_claim_attach_includes_effective_date_and_excludes_expiration_date(
    spark, tmp_path
):
    loss_dates = ["2024-12-31", "2025-01-01", "2025-08-01", "2026-01-01"]
    folder = write_landing_tables(
        tmp_path,
        pol_vehicle=[make_vehicle_row(1, "2025-01-01", "2026-01-01")],
        t_loss_reserve=[
            make_reserve_row(i, loss_date, loss_paid=10**i)
            for i, loss_date in enumerate(loss_dates)
        ],
    )
    assert collect_by_key(models.claim_attach(spark, folder), "loss_dt", "yyyyqt") == {
        date(2025, 1, 1): (202501,),
        date(2025, 8, 1): (202503,),
    }
    assert (
        models.accqtr_combined(spark, folder).selectExpr("sum(loss)").first()[0] == 10
    )


def test_open_unpaid_feature_counts_as_closed_without_payment(spark, tmp_path):
    folder = write_landing_tables(
        tmp_path,
        t_loss_reserve=[
            make_reserve_row(1, loss_paid=5),
            make_reserve_row(1, rsv_stat="OPEN", recovery=5),
        ],
    )
    assert row_counts(
        models.claim_features(spark, folder).select("close_cnt", "cwop_cnt")
    ) == {(2, 1): 1}
    assert row_counts(
        variants.claim_features_true_close(spark, folder).select(
            "close_cnt", "cwop_cnt"
        )
    ) == {(1, 0): 1}


def test_loss_reconciliation_balances(spark, awkward_folder):
    rows = loss_reconciliation(spark, awkward_folder).collect()
    assert all(
        r.scoped - r.unmapped - r.unattached + r.overcounted - r.no_premium
        == r.in_exhibit
        for r in rows
    )
    assert all(
        any(row[column] for row in rows)
        for column in ("unmapped", "unattached", "overcounted", "no_premium")
    )


def test_indicated_factor_is_null_without_onlevel_premium(spark, tmp_path):
    folder = write_landing_tables(
        tmp_path,
        pol_vehicle=[make_vehicle_row(1)],
        t_loss_reserve=[make_reserve_row(1, loss_paid=5)],
    )
    assert collect_by_key(
        rate_indication(spark, folder), "cvg", "olep", "loss", "indicated_factor"
    )["PD"] == (0, 5, None)


def test_folded_book_produces_same_exhibits(spark, awkward_folder):
    book = Book(spark, awkward_folder)
    folded_book = book.folded()
    assert_same_rows(folded_book.exhibit1, book.exhibit1)
    assert_same_rows(folded_book.exhibit2, book.exhibit2)


@pytest.mark.parametrize(
    "model",
    [models.exhibit1, models.exhibit2, models.claim_attach, models.policy_windows],
)
def test_unbounded_tables_are_not_auto_broadcast(spark, small_folder, model):
    # Only hot key lists are broadcast, and each has a fixed row limit.
    plan = get_executed_plan(model(spark, small_folder))
    assert plan.count("BroadcastExchange") == plan.count("TakeOrderedAndProject")


def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, small_folder, configure
):
    configure("spark.sql.maxMetadataStringLength", "2000")
    scan = next(
        line
        for line in get_executed_plan(
            models.claim_features(spark, small_folder)
        ).splitlines()
        if "FileScan" in line
    )
    assert "EqualTo(prod_cd,PA)" in scan and "GreaterThanOrEqual(acc_mo,201901)" in scan
    assert "trans_ts" not in scan and "rsv_stat" not in scan


@pytest.mark.parametrize(
    ("model", "shuffles"),
    [
        (models.full_term_premium, 1),
        (models.onlevel_premium, 1),
        (models.policy_premium, 4),
    ],
)
def test_each_input_is_shuffled_once(spark, small_folder, as_if_large, model, shuffles):
    assert get_executed_plan(model(spark, small_folder)).count("Exchange") == shuffles
