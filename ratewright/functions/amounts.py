"""Fixed-point arithmetic for money and exposure.

Spark sums decimals in arbitrary-precision buffers, several times slower than it sums integers.
Large tables are therefore aggregated as scaled integers, which is just as exact. The column prefix
gives the unit: `cents_x` holds x in cents and `ticks_x` holds x in ten-thousandths of a car-year.
Their product could overflow 64 bits, so it is split: x is `dollars_x` plus `micros_x`
millionths. `publish` converts all of them back to decimals.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType

from ratewright.functions.expressions import aliased_sql

UNIT_PLACES = {"cents": 2, "ticks": 4}
MILLION = 1_000_000

PAID = "(coalesce(loss_paid, 0) - coalesce(recovery, 0))"
INCURRED = f"({PAID} + coalesce(reserve_change, 0))"


def money(amount: str) -> str:
    return f"CAST({amount} AS DECIMAL(18, 2))"


def money_sum(amount: str) -> str:
    """Sum an amount over a group, returning zero if there are no non-null values."""
    return money(f"coalesce(sum({amount}), 0)")


def to_cents(amount: str) -> str:
    return f"bigint({amount} * 100)"


def source_cents(amount: str) -> str:
    """Convert to cents faster than `to_cents`. Only for source row amounts, which fit within double precision."""
    return f"bigint(rint(double({amount}) * 100))"


def from_units(units: str, scale: int, precision: int = 18) -> str:
    """Convert an integer in units of 10 ** -scale to a decimal."""
    return f"CAST(CAST({units} AS DECIMAL({precision}, 0)) * 1E-{scale}BD AS DECIMAL({precision}, {scale}))"


def sum_of_products(name: str, cents: str, ticks: str) -> dict[str, str]:
    """Build aggregates for the exact sum of amount times exposure, as `dollars_<name>` and `micros_<name>`."""
    micros = f"sum({cents} % {MILLION} * {ticks})"
    return {
        f"dollars_{name}": f"sum({cents} div {MILLION} * {ticks}) + {micros} div {MILLION}",
        f"micros_{name}": f"{micros} % {MILLION}",
    }


def exposure_units(days: str, year_days: str, scale: int) -> str:
    """Convert days to a fraction of the year in units of 10 ** -scale, rounding half up."""
    return f"(({days} * {2 * 10**scale}L + {year_days}) div (2 * {year_days}))"


def annualize(cents: str, term_months: str) -> str:
    """Convert term premium in cents to dollars per year, or zero if `term_months` is null or not positive."""
    return f"if({term_months} > 0, 12D / {term_months} * ({cents} / 100D), 0D)"


def residual(total: str, components: Iterable[str]) -> str:
    """Subtract the components from the total, in order."""
    return "(" + " - ".join([total, *components]) + ")"


def publish(frame: DataFrame) -> DataFrame:
    """Convert scaled integer columns to decimals and drop their unit prefixes."""
    select_exprs = []
    for column in frame.columns:
        unit, _, name = column.partition("_")
        if unit in UNIT_PLACES:
            # Most losses are zero, so skip the decimal arithmetic for zeros.
            select_exprs.append(
                f"if({column} = 0, 0, {from_units(column, UNIT_PLACES[unit])}) AS {name}"
            )
        elif unit == "dollars":
            select_exprs.append(
                f"CAST({column} + {from_units(f'micros_{name}', 6, 19)} AS DECIMAL(28, 6)) AS {name}"
            )
        elif unit != "micros":
            select_exprs.append(column)
    return frame.selectExpr(*select_exprs)


def convert_money_to_cents(frame: DataFrame) -> DataFrame:
    """Replace each money column x of a published table with `cents_x`."""
    select_exprs = {}
    for field in frame.schema:
        if isinstance(field.dataType, DecimalType) and field.dataType.scale == 2:
            select_exprs[f"cents_{field.name}"] = to_cents(field.name)
        else:
            select_exprs[field.name] = field.name
    return frame.selectExpr(*aliased_sql(select_exprs))
