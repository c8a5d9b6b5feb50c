"""Run parameters shared by the jobs.

Nothing in the library reads the clock: every run gets its ``as_of`` and
its labels from a :class:`RunConfig`. The defaults describe the bundled
sample tables, whose data "now" is 2025-01-15 16:45:30; production runs
pass their own configuration.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Parameter ids of the effective-dated log.
PARAM_SOURCE = 20
PARAM_TICKER = 21
PARAM_IDENTIFIER = 22
PARAM_EXPORT_FLAG = 59
PARAM_PRODUCT = 60
PARAM_SUBGROUP = 61

# The five landed feeds, in reporting order.
FEEDS = ("rss", "tenor", "quote", "fund", "coin")


@dataclass(frozen=True)
class RunConfig:
    as_of: dt.datetime = dt.datetime(2025, 1, 15, 16, 45, 30)
    ticker_source: str = "Yahoo Finance"
    # Sources whose prices must be above zero (fund and coin pages).
    positive_sources: tuple[str, ...] = ("Valbank Börse",)
    # Feeds whose extracted prices must be above zero.
    positive_feeds: tuple[str, ...] = ("fund", "coin")
    rss_rate_name: str = "R10"
    tenor_product: str = "FIXED"
    tenors: tuple[int, ...] = (12, 60, 120, 180)
    fund_currency_label: str = "CHF"
    # Regular expression of the coin's row label on the coin page.
    coin_label_pattern: str = r"20 Fr\.\s*Vreneli"
    trailing_days: int = 400
    quantile_days: int = 30
    stale_days: int = 7
    bar_window_days: int = 5
    missing_days_window: int = 30
    year_end_cutoff: dt.datetime = dt.datetime(2024, 12, 31, 23, 59, 59, 999999)
    extra: dict = field(default_factory=dict)

    @property
    def run_date(self) -> dt.date:
        return self.as_of.date()

    @property
    def year_ago(self) -> dt.datetime:
        """The run time on the same day one year earlier (28 February for a leap day)."""
        leap = (self.as_of.month, self.as_of.day) == (2, 29)
        return self.as_of.replace(year=self.as_of.year - 1, day=28 if leap else self.as_of.day)

    @property
    def run_minute(self) -> dt.datetime:
        return self.as_of.replace(second=0, microsecond=0)


DEFAULT = RunConfig()
