from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from shelflife.errors import InputError
from shelflife.policy import DEFAULT_POLICY, Policy


def test_horizons_use_calendar_years():
    assert DEFAULT_POLICY.reading_horizon == datetime(2023, 8, 1)
    assert DEFAULT_POLICY.on(date(2024, 2, 29)).horizon(2) == datetime(2022, 2, 28)
    assert DEFAULT_POLICY.on(date(2024, 2, 29)).horizon(4) == datetime(2020, 2, 29)


def test_example_config_matches_defaults():
    assert (
        Policy.from_toml(Path(__file__).parents[1] / "config/policy.toml")
        == DEFAULT_POLICY
    )


def test_config_overrides_only_specified_keys(tmp_path):
    path = tmp_path / "policy.toml"
    path.write_text("as_of = 2026-01-15\nreading_years = 3\n")
    assert Policy.from_toml(path) == Policy(
        as_of=datetime(2026, 1, 15), reading_years=3
    )


@pytest.mark.parametrize(
    "text",
    [
        "reading_year = 3",
        "reading_years = -1",
        "reading_years = 1.5",
        "max_deletion_percent = 101",
        "invoice_live_years = 8",
        "as_of = 'soon'",
        "side_table_years = { log = -2 }",
        "not toml",
    ],
)
def test_rejects_invalid_config(tmp_path, text):
    path = tmp_path / "policy.toml"
    path.write_text(text)
    with pytest.raises(InputError):
        Policy.from_toml(path)


def test_rejects_timezone_aware_as_of():
    with pytest.raises(InputError, match="time zone"):
        Policy(as_of=datetime(2025, 8, 1, tzinfo=UTC))
