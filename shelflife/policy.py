"""Retention policy: the retention period for each class of data, and the deletion limits."""

from __future__ import annotations

import calendar
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, replace
from datetime import date, datetime, time

from shelflife.errors import InputError


def _default_side_table_years() -> dict[str, int]:
    # A token's date is its expiry date, so it can be deleted as soon as that has passed.
    return {"log": 2, "email_tracking": 2, "api_response": 1, "token": 0}


def _default_batch_sizes() -> dict[str, int]:
    # Rows per logged batch or transaction: the larger the table, the smaller its batches.
    return {
        **dict.fromkeys(
            ("reading", "email_attachment", "invoice_detail", "address"), 1000
        ),
        **dict.fromkeys(("email", "tenant", "contact"), 5000),
        "phone": 10_000,
    }


@dataclass(frozen=True)
class Policy:
    """Retention periods in calendar years, counted back from ``as_of``.

    ``as_of`` is the export time rather than the current time, so a job that is rerun or restarted
    a day later selects the same rows. A row dated exactly on a cutoff (horizon) is retained.
    """

    as_of: datetime = datetime(2025, 8, 1)
    reading_years: int = 2
    account_years: int = 7
    community_years: int = 7
    invoice_years: int = 5
    invoice_live_years: int = 3
    invoice_archive_years: int = 7
    attachment_years: int = 3
    side_table_years: Mapping[str, int] = field(
        default_factory=_default_side_table_years
    )
    max_deletion_percent: int = 50
    require_backup: bool = True
    require_dry_run: bool = True
    batch_sizes: Mapping[str, int] = field(default_factory=_default_batch_sizes)

    def __post_init__(self) -> None:
        periods = {
            name: value for name, value in vars(self).items() if name.endswith("_years")
        }
        periods.update(periods.pop("side_table_years"))
        for name, years in periods.items():
            if not isinstance(years, int) or years < 0:
                raise InputError(
                    f"{name} must be a whole number of years, not {years!r}"
                )
        if self.invoice_live_years > self.invoice_archive_years:
            raise InputError("invoice_live_years must not exceed invoice_archive_years")
        if not 0 <= self.max_deletion_percent <= 100:
            raise InputError("max_deletion_percent must lie between 0 and 100")
        for name in ("require_backup", "require_dry_run"):
            if not isinstance(getattr(self, name), bool):
                raise InputError(f"{name} must be true or false")
        for name, batch_size in self.batch_sizes.items():
            if not isinstance(batch_size, int) or batch_size < 1:
                raise InputError(
                    f"the batch size of {name} must be 1 or more, not {batch_size!r}"
                )
        if self.as_of.tzinfo is not None:
            raise InputError(
                "as_of must have no time zone, like the times in the tables"
            )

    @classmethod
    def from_toml(cls, path: str) -> Policy:
        """Load a policy file. Unknown settings are rejected, as a typo could shorten retention."""
        try:
            with open(path, "rb") as policy_file:
                settings = tomllib.load(policy_file)
            if "as_of" in settings:
                settings["as_of"] = datetime.fromisoformat(str(settings["as_of"]))
        except (OSError, ValueError) as error:
            raise InputError(f"cannot read the policy {path}: {error}") from error
        unknown_keys = sorted(
            settings.keys() - {policy_field.name for policy_field in fields(cls)}
        )
        if unknown_keys:
            raise InputError(f"unknown settings in {path}: {', '.join(unknown_keys)}")
        return cls(**settings)

    def on(self, day: date) -> Policy:
        """Return a copy of the policy with ``as_of`` set to midnight on ``day``."""
        return replace(self, as_of=datetime.combine(day, time()))

    def horizon(self, years: int) -> datetime:
        """Return ``as_of`` minus whole calendar years; February 29 falls back to February 28."""
        year = self.as_of.year - years
        last_day = calendar.monthrange(year, self.as_of.month)[1]
        return self.as_of.replace(year=year, day=min(self.as_of.day, last_day))

    @property
    def reading_horizon(self) -> datetime:
        return self.horizon(self.reading_years)

    @property
    def account_horizon(self) -> datetime:
        return self.horizon(self.account_years)

    @property
    def community_horizon(self) -> datetime:
        return self.horizon(self.community_years)

    @property
    def invoice_horizon(self) -> datetime:
        return self.horizon(self.invoice_years)


DEFAULT_POLICY = Policy()
