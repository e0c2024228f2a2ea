"""Tests for study parameters and settings file parsing."""

from datetime import date
from pathlib import Path

import pytest

from ratewright import Study
from ratewright.settings import parse_source_groups, read_settings, parse_study
from ratewright.sources.systems import FolderSource

EXAMPLE_CONFIG_PATH = str(Path(__file__).parent.parent / "examples" / "warehouse.toml")


def test_date_range_is_derived_from_first_quarter_and_valuation_date():
    study = Study(valuation_date=date(2024, 5, 15), first_quarter=202103)
    assert (study.start, study.end) == (date(2021, 7, 1), date(2024, 5, 15))
    assert study.first_accident_month == 202101
    assert len(study.quarter_indexes) == 12


@pytest.mark.parametrize(
    "parameters",
    [
        {"first_quarter": 201905},
        {"loss_basis": "net"},
        {"coverages": ("BI", "GLASS")},
        {"first_quarter": 202503},
    ],
)
def test_study_rejects_invalid_parameters(parameters):
    with pytest.raises(ValueError):
        Study(**parameters)


def test_calendar_span_expands_to_cover_study_period():
    study = Study(valuation_date=date(2026, 7, 1), first_quarter=201503)
    assert (study.start, study.end, study.calendar_span) == (
        date(2015, 7, 1),
        date(2026, 7, 1),
        (2015, 2026),
    )
    assert Study().calendar_span == (2017, 2025)


@pytest.mark.parametrize(
    ("name", "code"),
    [("UMPD", "UMPD"), ("FEES", "YANKEE_FEE"), ("bi", "X"), ("OTHER", "X")],
)
def test_with_coverage_rejects_reserved_names_and_codes(name, code):
    with pytest.raises(ValueError):
        Study().with_coverage(name, [code])


def test_with_coverage_appends_coverage_and_inserts_rule_before_other():
    study = Study().with_coverage("RENTAL", ["RENTAL"])
    assert study.coverages[-1] == "RENTAL"
    assert [rule.coverage for rule in study.claim_rules[-3:]] == [
        "UM",
        "RENTAL",
        "OTHER",
    ]


def test_cli_options_override_settings_file():
    study = parse_study(
        read_settings(EXAMPLE_CONFIG_PATH), first_quarter=202001, loss_basis=None
    )
    assert study == Study(first_quarter=202001).with_coverage("RENTAL", ["RENTAL"])


def test_source_groups_read_urls_from_environment(monkeypatch):
    # The JDBC URL and password are fake test values.
    monkeypatch.setenv(
        "POLICY_SOURCE", "jdbc:example://warehouse.invalid;password=made-up"
    )
    monkeypatch.delenv("CLAIMS_SOURCE", raising=False)
    policy_group, claims_group = parse_source_groups(
        read_settings(EXAMPLE_CONFIG_PATH), Study()
    )
    assert policy_group.source.connections == 32 and "made-up" not in repr(policy_group)
    assert (
        policy_group.tables["pol_vehicle"].with_prefix(policy_group.prefix).source
        == "actuarial.auto_2025q2_vehicles"
    )
    assert policy_group.tables["pol_cvg"].is_query and len(policy_group.tables) == 11
    assert (
        claims_group.source is None
        and "prod_cd" in claims_group.tables["t_loss_reserve"].where
    )
    assert parse_source_groups({}, Study(), claims="/data/claims")[
        1
    ].source == FolderSource("/data/claims")
