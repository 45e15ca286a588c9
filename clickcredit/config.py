"""Job configuration: every constant of the attribution job as a parameter.

The defaults reproduce the production job: a 25-day window ending yesterday, four
markets with their time zones, one business unit, and horizons of 24, 48, 72 and
168 hours.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

# Markets in scope and the time zone used to turn a hit's epoch time into local
# wall-clock time (site code -> IANA zone).
DEFAULT_MARKETS: dict[str, str] = {
    "MLA": "America/Argentina/Buenos_Aires",
    "MLB": "America/Sao_Paulo",
    "MLM": "America/Mexico_City",
    "MCO": "America/Bogota",
}

# App names that identify app hits, in first-match order (app name -> platform).
DEFAULT_APP_PLATFORMS: dict[str, str] = {
    "Shop iOS": "iOS",
    "Shop Android": "Android",
}

# Values of the device custom dimension (index 1) and the web platform they mean,
# in first-match order.
DEFAULT_DEVICE_PLATFORMS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Web Desktop", ("desktop", "tablet", "UNKNOWN", "forced_desktop")),
    ("Web Mobile", ("mobile",)),
)

# Description stored with the published report table, exactly as the business
# publishes it (it says 7 days although the window is 25).
REPORT_DESCRIPTION = "Tabla temporal con data de Atribución de los últimos 7 dias"

# Characters removed from both ends of market and item codes: space, tab, line
# feed, carriage return, vertical tab and form feed.
CODE_WHITESPACE = " \t\n\r\x0b\x0c"


@dataclass(frozen=True)
class AttributionConfig:
    """Parameters of one attribution run.

    ``as_of`` is the run date; the window is ``as_of - lookback_days`` to
    ``as_of - 1`` day, both included. When it is ``None`` the jobs resolve it from
    the data as the day after the newest session date, which is the date a daily
    run over fresh data would use.
    """

    as_of: dt.date | None = None
    lookback_days: int = 25
    markets: dict[str, str] = field(default_factory=lambda: dict(DEFAULT_MARKETS))
    business_unit: str = "ML"
    excluded_status: str = "cancelled"
    action_contains: str = "SUPERMERCADO"
    category_contains: str = "LANDINGS"
    label_contains: tuple[str, ...] = ("DEAL", "_L1=", "_L2=", "_L3=")
    app_platforms: dict[str, str] = field(default_factory=lambda: dict(DEFAULT_APP_PLATFORMS))
    device_dimension: int = 1
    device_platforms: tuple[tuple[str, tuple[str, ...]], ...] = DEFAULT_DEVICE_PLATFORMS
    deal_prefix_length: int = 3
    horizons: tuple[int, ...] = (24, 48, 72, 168)
    description: str = REPORT_DESCRIPTION
    # Width of the time buckets that split each visitor's touches in the as-of
    # join, so that one heavy visitor is spread over many tasks.
    asof_bucket_hours: int = 1
    # Most new files that a streaming job takes into one batch, per input.
    files_per_batch: int = 100

    def with_as_of(self, as_of: dt.date | str) -> "AttributionConfig":
        return replace(self, as_of=to_date(as_of))

    @property
    def window(self) -> tuple[dt.date, dt.date]:
        """First and last date of the trailing window, both included."""
        if self.as_of is None:
            raise ValueError("as_of is not resolved; call resolve_as_of first")
        return (
            self.as_of - dt.timedelta(days=self.lookback_days),
            self.as_of - dt.timedelta(days=1),
        )

    @property
    def market_codes(self) -> list[str]:
        return list(self.markets)


def to_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
