"""Reading a study, a table map and lookups from a TOML file; `examples/warehouse.toml` shows the layout."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping
from dataclasses import replace
from pathlib import Path
from typing import Any

from ratewright.jobs.landing import SourceGroup, claims_group, policy_group
from ratewright.plans.enrichment import LookupFile
from ratewright.sources.systems import DatabaseSource, Extract, resolve_source
from ratewright.study import STUDY, ClaimRule, OnLevelTable, Study

Settings = Mapping[str, Any]


def read_settings(path: str | None) -> Settings:
    return tomllib.loads(Path(path).read_text(encoding="utf-8")) if path else {}


def parse_study(settings: Settings, base: Study = STUDY, **overrides: Any) -> Study:
    """Return a copy of `base` updated with the `[study]` table and then any overrides that are not None."""
    config = {
        **settings.get("study", {}),
        **{name: value for name, value in overrides.items() if value is not None},
    }
    added_coverages = config.pop("added_coverages", {})
    for name, entry_type in (
        ("claim_rules", ClaimRule),
        ("onlevel_tables", OnLevelTable),
    ):
        if name in config:
            config[name] = [entry_type(**entry) for entry in config[name]]
    study = replace(
        base,
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in config.items()
        },
    )
    for coverage, coverage_codes in added_coverages.items():
        study = study.with_coverage(coverage, coverage_codes)
    return study


def parse_lookups(settings: Settings) -> list[LookupFile]:
    """Return one lookup for each `[lookups.<attribute>]` table."""
    return [
        LookupFile(attribute, **entry)
        for attribute, entry in settings.get("lookups", {}).items()
    ]


def parse_source_groups(
    settings: Settings, study: Study, **addresses: str | None
) -> list[SourceGroup]:
    """Build the source groups by merging the `[policy]` and `[claims]` settings into the default table mappings.

    A group's address comes from the keyword argument of the same name, falling back to the environment
    variable named by its `address_variable`, which keeps passwords out of the config file.
    """
    groups = []
    for default_group in (policy_group(None, study), claims_group(None, study)):
        config = settings.get(default_group.name, {})
        source = resolve_source(
            addresses.get(default_group.name)
            or os.environ.get(config.get("address_variable", ""))
        )
        if isinstance(source, DatabaseSource):
            source = replace(
                source,
                **{
                    key: config[key]
                    for key in ("options", "connections")
                    if key in config
                },
            )
        tables = dict(default_group.tables)
        for name, entry in config.get("tables", {}).items():
            tables[name] = replace(
                tables.get(name, Extract(name)),
                **({"source": entry} if isinstance(entry, str) else entry),
            )
        groups.append(
            SourceGroup(default_group.name, source, tables, config.get("prefix", ""))
        )
    return groups
