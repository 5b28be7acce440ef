"""Run parameters shared by every operator."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

UTC = dt.timezone.utc

# The exports bundled with this project are cut at this instant; reports
# over them are "as of" it. Pass another value for a live run.
EXPORT_AS_OF = dt.datetime(2026, 4, 1, tzinfo=UTC)


@dataclass(frozen=True)
class Settings:
    """Parameters of one analytics run.

    as_of replaces the wall clock, so a run is reproducible: activity is
    judged against ``as_of - active_days`` and the spend window ends at the
    month of ``as_of``.
    """

    as_of: dt.datetime = EXPORT_AS_OF
    active_days: int = 60
    spend_window_months: int = 12
    # Spend-spike rule: latest month above ratio x baseline, usage within
    # the tolerance of its baseline, over this many prior calendar months.
    spike_ratio: float = 1.25
    flat_usage_tolerance: float = 0.10
    baseline_months: int = 3
    # Utilization histogram bins over [0, 1].
    histogram_bins: int = 20
    # Accepted directory account states.
    account_states: tuple[str, ...] = field(
        default=("active", "suspended", "deprovisioned")
    )

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is None:
            object.__setattr__(self, "as_of", self.as_of.replace(tzinfo=UTC))

    @property
    def as_of_utc(self) -> dt.datetime:
        return self.as_of.astimezone(UTC)

    @property
    def as_of_date(self) -> dt.date:
        return self.as_of_utc.date()

    @property
    def activity_cutoff(self) -> dt.datetime:
        return self.as_of_utc - dt.timedelta(days=self.active_days)

    @property
    def as_of_month(self) -> dt.date:
        return self.as_of_date.replace(day=1)

    @property
    def spend_window_start(self) -> dt.date:
        return add_months(self.as_of_month, -(self.spend_window_months - 1))


def add_months(day: dt.date, months: int) -> dt.date:
    """First-of-month arithmetic on a month start."""
    index = day.year * 12 + (day.month - 1) + months
    return dt.date(index // 12, index % 12 + 1, 1)


def month_before(instant: dt.datetime) -> dt.datetime:
    """The same day and time one calendar month earlier, or that month's last day where it is shorter."""
    first = add_months(instant.date().replace(day=1), -1)
    days = (instant.date().replace(day=1) - first).days
    return instant.replace(year=first.year, month=first.month, day=min(instant.day, days))
