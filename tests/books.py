"""Test data builders for small books of business. All policies, agencies and claims are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from itertools import chain
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ratewright import codes
from ratewright.sources.schemas import MONEY, source_schemas
from ratewright.study import ONLEVEL_TABLES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY: pa.decimal128(12, 2),
}
PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    MONEY: Decimal,
}


def write_rows(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write rows with a source table's schema. Dates and amounts may be strings; missing columns are null."""
    rows, columns = list(rows), {}
    for column, data_type in source_schemas()[table].items():
        values = [row.get(column) for row in rows]
        if data_type in PARSERS:
            values = [
                None if value is None else PARSERS[data_type](str(value))
                for value in values
            ]
        columns[column] = pa.array(values, ARROW_TYPES[data_type])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_landing_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all source tables to a landing folder. Omitted tables are written empty."""
    for table in source_schemas():
        write_rows(folder / f"{table}.parquet", table, tables.get(table, ()))
    return str(folder)


def make_vehicle_row(
    key: int,
    start: str | date = "2021-01-01",
    end: str | date = "2022-01-01",
    **overrides,
) -> dict:
    """Build an in-scope vehicle row, by default on annual term 1 of policy P1."""
    dates = {
        "orgl_pol_eff_dt": "2015-01-01",
        "cur_term_eff_dt": start,
        "pol_state_eff_dt": start,
        "row_xptn_dt": end,
    }
    return {
        "veh_unit_pk": key,
        "pol_pk": 1,
        "pol_num": "P1",
        "pol_stat": "ACTIVE",
        "pol_term": 12,
        **dates,
        **overrides,
    }


def make_coverage_row(key: int | None, code: str | None, amount, **overrides) -> dict:
    """Build a coverage row that contributes to premium."""
    return {
        "veh_unit_pk": key,
        "cvg_cd": code,
        "full_term_prmm_total": amount,
        "cntrbt_to_prmm_flg": "Y",
        **overrides,
    }


def make_reserve_row(
    claim_number: int | None, day: str | date = "2021-02-10", **overrides
) -> dict:
    """Build an in-scope property-damage reserve record on policy P1, booked on the loss date."""
    scope = {
        "prod_cd": "PA",
        "co_cd": "PSIA",
        "policy_state": "NJ",
        "prmy_acc_cause": "collision",
    }
    dates = {
        "acc_mo": int(str(day)[:7].replace("-", "")),
        "loss_dt": day,
        "trans_ts": f"{day} 12:00:00",
    }
    return {
        "pol_num": "P1",
        "clm_num": claim_number,
        "peril_desc": "PD",
        "rsv_stat": "CLOSE",
        **scope,
        **dates,
        **overrides,
    }


def make_dirty_tables(seed: int, num_terms: int = 240) -> dict[str, list[dict]]:
    """Generate dirty tables with nulls, duplicates, invalid or edge-case codes and dates, and skewed keys.

    One policy has a third of the terms and claims, one claim number a third of the bookings,
    and one vehicle a large share of the detail rows. Many terms have a null key.
    """
    rng = random.Random(seed)
    choice = rng.choice

    def random_amount(low: int, high: int) -> Decimal:
        return Decimal(rng.randrange(low * 100, high * 100)) / 100

    def corrupt_rows(rows: list[dict], add_duplicates: bool = True) -> list[dict]:
        rows = [
            {
                column: None if rng.random() < 0.02 else value
                for column, value in row.items()
            }
            for row in rows
        ]
        return rows + rng.sample(rows, len(rows) // 20 * add_duplicates)

    limits = [*chain(*codes.LIMIT_BANDS.values()), "10,000", ""]
    column_values = {
        "co_cd": ["PSIA", "ALN_PIC"],
        "agcy_name": [
            "Alder & Co",
            "alder & co",
            "",
            "zinnia",
            "Ölbaum",
            "O'Neil \\ Sons",
            "\U0001f697",
            "Ａ",
        ],
        "agcy_cd": ["A1", "A2"],
        "pol_term": [12, 12, 6, 6, 9, 7, 0, -6],
        "pol_stat": ["ACTIVE", "EXPIRED"] * 6 + ["QUOTE", "active"],
        "drv_veh_combo": ["DV1D1", "DV10D2", "DV2D2", "dv1"],
        "ho_lvl_typ": [*chain(*codes.COMPANION_CLASSES.values()), "HO_5", "ho_1", ""],
        "lps_day_ct": limits,
        "pri_bi_lmt_cat": ["Low", "MED", "High", "VeryHigh", "Other"],
        "max_drv_exp_grp": ["L", "M", "H", "VH", "vh"],
        "undwrtg_tier": ["T1", "T2", "T3"],
        "fincl_resp_grp": ["F1", "F2"],
        "full_cvg_flg": ["Y", "N"],
        "pay_pln": ["FULL", "MONTHLY"],
        "terrty_cd": ["101", "102", "103", "101 "],
        "grgng_zip_cd": [f"07{suffix:03d}" for suffix in range(20)],
    }
    start_dates = [
        date(2018, 1, 1) + timedelta(days=rng.randrange(2850)) for _ in range(60)
    ]
    start_dates += [
        date(2020, 2, 29),
        date(2018, 1, 1),
        date(2019, 1, 1),
        date(2024, 5, 15),
        date(2025, 5, 1),
        date(2025, 7, 1),
    ] * 2
    vehicles = []
    for term in range(num_terms):
        start = choice(start_dates)
        term_columns = {
            **{column: choice(values) for column, values in column_values.items()},
            "pol_pk": choice([term, term, term, term << 21, -term, 7, None]),
            "pol_num": choice(
                [
                    "FLEET",
                    f"P{rng.randrange(40)}",
                    choice([f"P{rng.randrange(40)}"] * 9 + [""]),
                ]
            ),
            "cur_term_eff_dt": start,
        }
        end = choice(
            [
                start + timedelta(days=days)
                for days in [365] * 10 + [181] * 10 + [1, 0, -20, 1200]
            ]
            + [date(9999, 12, 31)]
        )
        for _ in range(choice([1, 1, 2, 3, 5])):
            overrides = {
                column: choice(values)
                for column, values in column_values.items()
                if rng.random() < 0.1
            }
            update_date = min(
                start + timedelta(days=rng.randrange(700)), date(2025, 8, 14)
            )
            vehicles.append(
                make_vehicle_row(
                    0,
                    start + timedelta(days=choice([0] * 6 + [40, -5])),
                    end,
                    src_updt_dt=update_date,
                    **{**term_columns, **overrides},
                )
            )
    vehicle_keys = rng.sample(range(-50, 5000), len(vehicles))
    foreign_keys = [*vehicle_keys, *[vehicle_keys[0]] * (len(vehicle_keys) // 2), 9001]

    coverage_codes = [
        *chain(*codes.PREMIUM_BUCKETS.values()),
        *codes.NON_PREMIUM_CODES,
        *["RENTAL", "TOWING", "COLL", "COMP"] * 4,
        "bi",
    ]
    coverage_rows = [
        make_coverage_row(
            key,
            code,
            random_amount(-40, 900),
            lmt_1_desc=choice(limits),
            cntrbt_to_prmm_flg=choice("YYYYYYYYNy"),
        )
        for key in foreign_keys
        for code in ["BI", "PD", *rng.sample(coverage_codes, 4)][
            : choice([0, 6, 6, 6, 6, 6, 6])
        ]
    ]

    bookings = []
    for claim_index in range(num_terms * 2):
        vehicle = choice(vehicles)
        loss_date = choice(
            [
                vehicle["pol_state_eff_dt"]
                + timedelta(days=choice([-1, 0, 181, 365, *range(1, 180, 9)]))
            ]
            * 8
            + [date(2021, 9, choice([1, 2]))]
        )
        accident_month = choice(
            [loss_date.year * 100 + loss_date.month] * 20
            + [
                loss_date.year * 100,
                loss_date.year * 100 + 13,
                loss_date.year * 10000 + 315,
                202406,
            ]
        )
        policy_number = choice([vehicle["pol_num"]] * 20 + ["p1", "P1 ", "P1\n"])
        claim_number = choice([claim_index, claim_index, 1])
        peril, code = choice(
            [
                ("BI", "COLL"),
                ("PD", None),
                ("PD", "PD"),
                ("PIP", "PIP"),
                ("UMPD", "COMP"),
                ("X", "COMP"),
                ("UMBI", "RENTAL"),
                (None, "COLL"),
                ("X", "RENTAL"),
                ("X", "TOWING"),
                ("pd", "GLASS"),
            ]
        )
        for _ in range(choice([1, 2, 4])):
            booking_date = choice(
                [loss_date + timedelta(days=choice([-3, 0, 0, 10, 100, 500, 1100]))] * 6
                + [date(2025, 6, 1), date(2025, 7, 1)]
            )
            columns = {
                "trans_ts": datetime.combine(
                    booking_date,
                    choice([time(0), time(2, 30), time(23), time(23, 0, 0, 1)]),
                ),
                "loss_paid": choice(
                    [0, 500, random_amount(0, 9000), random_amount(0, 90000)]
                ),
                "reserve_change": choice(
                    [None, 0, 25000, -25000, random_amount(-9000, 9000)]
                ),
                "recovery": choice([None, None, 0, 500, random_amount(0, 5000)]),
                "rsv_stat": choice(["CLOSE", "CLOSE", "OPEN", "Close"]),
                "void_flg": choice([None] * 8 + ["N"] * 8 + ["Y", "n"]),
                "prod_cd": choice(["PA"] * 15 + ["CA"]),
                "prmy_acc_cause": choice(["collision"] * 15 + ["rent", "Rent"]),
            }
            bookings.append(
                make_reserve_row(
                    claim_number,
                    loss_date,
                    pol_num=policy_number,
                    acc_mo=accident_month,
                    peril_desc=peril,
                    cvg_cd=code,
                    **columns,
                )
            )

    sales = [
        {
            "veh_unit_pk": choice(foreign_keys),
            "final_bus_src": choice(["eSales", "Agency", "ESALES", ""]),
        }
        for _ in vehicle_keys
    ]
    return {
        "pol_vehicle": [
            {**row, "veh_unit_pk": key}
            for key, row in zip(
                vehicle_keys, corrupt_rows(vehicles, add_duplicates=False)
            )
        ],
        "pol_cvg": corrupt_rows(coverage_rows),
        "pol_vehicleraw": corrupt_rows(sales),
        "t_loss_reserve": corrupt_rows(bookings),
        **{
            table.name: corrupt_rows(
                [
                    {
                        "veh_unit_pk": choice(foreign_keys),
                        table.amount: random_amount(-30, 900),
                    }
                    for _ in vehicle_keys[::2]
                ]
            )
            for table in ONLEVEL_TABLES
        },
    }
