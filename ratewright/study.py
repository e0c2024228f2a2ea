"""The parameters of an experience study."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, timedelta
from typing import NamedTuple

from ratewright import codes


class ClaimRule(NamedTuple):
    """A rule that maps reserve records to `coverage` when their `column` value is in `codes`."""

    column: str
    codes: tuple[str, ...]
    coverage: str


class OnLevelTable(NamedTuple):
    """A table of premium re-rated at current rates, and the coverage it contributes to."""

    name: str
    amount: str
    coverage: str

    @property
    def tag(self) -> str:
        return self.name.removeprefix("premium_").upper()


ONLEVEL_TABLES = (
    OnLevelTable("premium_bi", "totprem", "BI"),
    OnLevelTable("premium_pip", "totprem", "PIP"),
    OnLevelTable("premium_pd", "totprem", "PD"),
    OnLevelTable("premium_coll", "totprem", "COLL"),
    OnLevelTable("premium_comp", "totprem", "COMP"),
    OnLevelTable("premium_umbi", "totprem", "UM"),
    OnLevelTable("premium_umpd", "totprem", "UM"),
    OnLevelTable("premium_total_veh", "total", codes.TOTAL),
)


@dataclass(frozen=True)
class Study:
    """Configuration that controls how a study filters and groups rows.

    Attributes:
        valuation_date: exclusive end date for earning exposure.
        first_quarter: first accident quarter reported, as year * 100 + quarter.
        loss_basis: "incurred" or "paid", the amount reported as loss.
        calendar_years: minimum year range of the quarter calendar, extended to cover the study.
        earliest_expiry: vehicles whose coverage ended before this date are out of scope.
        coverages: coverages included in the quarterly tables, in column order.
        premium_buckets: warehouse coverage codes for each coverage except OTHER.
        claim_rules: rules mapping reserve records to coverages; the first match wins.
        onlevel_tables: sources of on-level premium; if empty, on-level columns are omitted.
        product, companies, state, excluded_cause: filters that define which claims are in scope.
    """

    valuation_date: date = date(2025, 7, 1)
    first_quarter: int = 201901
    loss_basis: str = "incurred"
    calendar_years: tuple[int, int] = (2017, 2025)
    earliest_expiry: date = date(2019, 1, 1)
    coverages: tuple[str, ...] = codes.COVERAGES
    premium_buckets: Mapping[str, tuple[str, ...]] = field(
        default_factory=codes.PREMIUM_BUCKETS.copy
    )
    claim_rules: tuple[ClaimRule, ...] = tuple(
        ClaimRule(*rule) for rule in codes.CLAIM_RULES
    )
    onlevel_tables: tuple[OnLevelTable, ...] = ONLEVEL_TABLES
    product: str = "PA"
    companies: tuple[str, ...] = codes.CLAIM_COMPANIES
    state: str = "NJ"
    excluded_cause: str = "rent"

    def __post_init__(self) -> None:
        if not 1 <= self.first_quarter % 100 <= 4:
            raise ValueError(
                f"first_quarter must be year * 100 + quarter, not {self.first_quarter}"
            )
        if self.loss_basis not in ("incurred", "paid"):
            raise ValueError(
                f"loss_basis must be 'incurred' or 'paid', not {self.loss_basis!r}"
            )
        if unmapped_coverages := set(self.coverages) - {
            *self.premium_buckets,
            codes.OTHER,
        }:
            raise ValueError(
                f"coverages without a premium bucket: {sorted(unmapped_coverages)}"
            )
        if self.end <= self.start:
            raise ValueError("the first quarter must start before the valuation date")

    @property
    def start(self) -> date:
        """Inclusive start date of the quarterly tables."""
        year, quarter = divmod(self.first_quarter, 100)
        return date(year, quarter * 3 - 2, 1)

    @property
    def end(self) -> date:
        """Exclusive end date of the quarterly tables."""
        return self.valuation_date

    @property
    def last_day(self) -> date:
        return self.end - timedelta(days=1)

    @property
    def calendar_span(self) -> tuple[int, int]:
        """First and last year of the quarter calendar."""
        return min(self.calendar_years[0], self.start.year), max(
            self.calendar_years[1], self.last_day.year
        )

    @property
    def quarter_indexes(self) -> range:
        """The reported quarters, indexed as year * 4 + quarter - 1."""
        first, last = (
            day.year * 4 + (day.month - 1) // 3 for day in (self.start, self.last_day)
        )
        return range(first, last + 1)

    @property
    def first_accident_month(self) -> int:
        """First accident month in scope for claims: always January of the first quarter's year."""
        return self.first_quarter - self.first_quarter % 100 + 1

    def buckets_in(self, order: Sequence[str]) -> list[str]:
        """Return the premium buckets' column suffixes: those in `order` first, then the rest."""
        return [
            name.lower()
            for name in dict.fromkeys([*order, *self.premium_buckets])
            if name in self.premium_buckets
        ]

    @property
    def premium_parts(self) -> list[str]:
        """Suffixes of the earned and on-level premium columns."""
        return [*self.buckets_in(codes.COVERAGES), "total", "other"]

    @property
    def unrated_buckets(self) -> set[str]:
        """Suffixes of the added coverages that have no on-level table."""
        rated_coverages = {
            *codes.PREMIUM_BUCKETS,
            *(table.coverage for table in self.onlevel_tables),
        }
        return {
            name.lower() for name in self.premium_buckets if name not in rated_coverages
        }

    def without_onlevel(self) -> Study:
        """Return a copy without on-level tables, so reports that omit on-level premium skip reading them."""
        return replace(self, onlevel_tables=())

    def with_onlevel_total_only(self) -> Study:
        """Return a copy for reports that need total on-level premium per vehicle but no coverage breakdown."""
        return replace(
            self,
            onlevel_tables=tuple(
                table for table in self.onlevel_tables if table.coverage == codes.TOTAL
            ),
        )

    def with_coverage(self, name: str, coverage_codes: Sequence[str]) -> Study:
        """Return a copy with `coverage_codes` broken out of OTHER, for both premium and claims.

        Until the new coverage has an on-level table, on-level premium is null for both it and OTHER.
        """
        new_codes = tuple(coverage_codes)
        if name.upper() in {
            codes.OTHER,
            codes.TOTAL,
            *map(str.upper, self.premium_buckets),
        }:
            raise ValueError(f"the coverage {name} exists already")
        if conflicting_codes := set(new_codes) & set(codes.NON_PREMIUM_CODES).union(
            *self.premium_buckets.values()
        ):
            raise ValueError(
                f"the codes {sorted(conflicting_codes)} are not part of OTHER"
            )
        named_rules = [
            rule for rule in self.claim_rules if rule.coverage != codes.OTHER
        ]
        other_rules = [
            rule for rule in self.claim_rules if rule.coverage == codes.OTHER
        ]
        return replace(
            self,
            coverages=(*self.coverages, name),
            premium_buckets={**self.premium_buckets, name: new_codes},
            claim_rules=(
                *named_rules,
                ClaimRule("cvg_cd", new_codes, name),
                *other_rules,
            ),
        )


STUDY = Study()
