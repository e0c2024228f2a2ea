"""Tests that incremental merges are idempotent, recover from crashes, and preserve unaffected data."""

from datetime import date

import pytest

from ratewright import Book, Study
from ratewright.incremental.claim_totals import ClaimTotals
from ratewright.incremental.exhibit_updates import QuarterExhibit, TermExhibit
from ratewright.incremental.policy_versions import PolicyHistory
from ratewright.sources.tables import read_table
from tests.books import (
    make_reserve_row,
    make_coverage_row,
    make_vehicle_row,
    write_landing_tables,
)
from tests.comparing import row_counts, get_file_mtimes, collect_by_key
from tests.stopping import SimulatedCrash, crash_at_marker

STUDY = Study().without_onlevel()


def test_later_transactions_add_and_remove_claim_feature_from_paid_count(
    spark, tmp_path
):
    transactions = [
        make_reserve_row(None, reserve_change=50),
        make_reserve_row(None, loss_paid=30),
        make_reserve_row(None, recovery=30),
    ]
    book = Book(
        spark,
        write_landing_tables(
            tmp_path / "book",
            pol_vehicle=[make_vehicle_row(1)],
            t_loss_reserve=transactions,
        ),
    )
    store = ClaimTotals(book, str(tmp_path / "output"))
    reserves_df, payments_df, recoveries_df = (
        book.table("t_loss_reserve").filter(f"{column} > 0")
        for column in ("reserve_change", "loss_paid", "recovery")
    )

    def read_totals():
        return list(
            row_counts(
                store.totals.read().select(
                    "rpt_cnt", "rptxcwop", "incurred", "last_batch"
                )
            ).elements()
        )

    store.merge(reserves_df, 0)
    with crash_at_marker("claim_totals"), pytest.raises(SimulatedCrash):
        store.merge(payments_df, 1)
    assert read_totals() == [(1, 0, 50, 0)]
    for _ in range(2):
        store.merge(payments_df, 1)
        assert read_totals() == [(1, 1, 80, 1)]
    store.merge(recoveries_df, 2)
    assert read_totals() == [(1, 0, 50, 2)]


def test_merge_rebuilds_only_changed_terms_and_preserves_exhibit_on_crash(
    spark, tmp_path
):
    initial_rows = [
        make_vehicle_row(5, terrty_cd="105"),
        make_vehicle_row(6, pol_pk=2),
        make_vehicle_row(7, pol_pk=3),
    ]
    changed_rows = [
        make_vehicle_row(1, "2021-06-01", terrty_cd="101"),
        make_vehicle_row(7, pol_pk=3, pol_stat="CANCELLED"),
    ]
    exhibit = TermExhibit(spark, str(tmp_path / "output"))
    exhibit.load(
        Book(
            spark,
            write_landing_tables(tmp_path / "before", pol_vehicle=initial_rows),
            STUDY,
        )
    )
    book = Book(
        spark,
        write_landing_tables(
            tmp_path / "after", pol_vehicle=[*initial_rows[:2], *changed_rows]
        ),
        STUDY,
    )
    changed_df = book.table("pol_vehicle").filter("veh_unit_pk IN (1, 7)")

    with crash_at_marker("june"), pytest.raises(SimulatedCrash):
        exhibit.merge(book, changed_df, "june")
    assert row_counts(exhibit.table.read().select("built_in")) == {("initial",): 3}
    for _ in range(2):
        exhibit.merge(book, changed_df, "june")
        stored_df = exhibit.table.read().select("pol_pk", "ppa_cnt", "terr", "built_in")
        assert row_counts(stored_df) == {
            (1, 2, "101", "june"): 2,
            (2, 1, None, "initial"): 1,
        }


def test_restatement_preserves_closed_quarters_and_their_files(spark, tmp_path):
    def make_book(name: str, expiry: str, paid: int) -> Book:
        claims = [
            make_reserve_row(1, "2021-02-10", loss_paid=paid),
            make_reserve_row(2, "2021-08-10", loss_paid=paid),
        ]
        tables = {
            "pol_vehicle": [make_vehicle_row(1, end=expiry)],
            "pol_cvg": [make_coverage_row(1, "PD", 9)],
            "t_loss_reserve": claims,
        }
        return Book(spark, write_landing_tables(tmp_path / name, **tables), STUDY)

    output_dir = str(tmp_path / "output")
    exhibit = QuarterExhibit(spark, output_dir)
    exhibit.restate(make_book("published", "2022-01-01", 10), "first", 201901)
    original_mtimes = get_file_mtimes(output_dir)
    corrected_book = make_book("corrected", "2021-10-01", 20)
    with crash_at_marker("second"), pytest.raises(SimulatedCrash):
        exhibit.restate(corrected_book, "second", 202103)
    for _ in range(2):
        exhibit.restate(corrected_book, "second", 202103)
        assert collect_by_key(exhibit.read(), "yyyyqt", "loss_pd") == {
            202101: (10,),
            202102: (0,),
            202103: (20,),
        }
    exhibit.restate(corrected_book, "third", 202102, 202102)
    assert collect_by_key(exhibit.read(), "yyyyqt", "row_xptn_dt") == {
        202101: (date(2022, 1, 1),),
        202102: (date(2021, 10, 1),),
        202103: (date(2021, 10, 1),),
    }
    assert original_mtimes.items() <= get_file_mtimes(output_dir).items()


def test_late_arriving_rows_split_and_merge_policy_versions(spark, tmp_path):
    def make_term_row(
        vehicle_key: int, policy_number: str, year: int, tier: str
    ) -> dict:
        return make_vehicle_row(
            vehicle_key,
            f"{year}-01-01",
            f"{year + 1}-01-01",
            pol_num=policy_number,
            undwrtg_tier=tier,
        )

    initial_rows = [
        make_term_row(10, "SPLIT", 2020, "T1"),
        make_term_row(11, "SPLIT", 2022, "T1"),
        make_term_row(12, "JOIN", 2020, "T1"),
        make_term_row(13, "JOIN", 2021, "T2"),
    ]
    late_rows = [
        make_term_row(1, "SPLIT", 2021, "T2"),
        make_term_row(2, "JOIN", 2021, "T1"),
    ]
    vehicles_df = Book(
        spark,
        write_landing_tables(
            tmp_path / "book", pol_vehicle=[*initial_rows, *late_rows]
        ),
    ).scoped
    history = PolicyHistory(spark, str(tmp_path / "output"))
    history.merge(vehicles_df.filter("veh_unit_pk >= 10"), "early")
    with crash_at_marker("policy_history"), pytest.raises(SimulatedCrash):
        history.merge(vehicles_df.filter("veh_unit_pk < 10"), "late")
    for batch_id in ("late", "late", "late-again"):
        history.merge(vehicles_df.filter("veh_unit_pk < 10"), batch_id)
    assert sorted(
        history.table.read()
        .select("pol_num", "valid_from", "valid_to", "undwrtg_tier")
        .collect()
    ) == [
        ("JOIN", date(2020, 1, 1), None, "T1"),
        ("SPLIT", date(2020, 1, 1), date(2021, 1, 1), "T1"),
        ("SPLIT", date(2021, 1, 1), date(2022, 1, 1), "T2"),
        ("SPLIT", date(2022, 1, 1), None, "T1"),
    ]
