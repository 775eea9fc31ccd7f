"""Run parameters shared by the jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class RunParams:
    """Parameters of one model refresh.

    ``as_of`` replaces the current date wherever a KPI depends on "today",
    so a rerun gives the same answer.  ``corrected`` switches the handful of
    business rules that have a documented alternative reading.
    """

    client: str = "100"
    rate_type: str = "M"
    from_currency: str = "USD"
    to_currency: str = "EUR"
    conversion_date: dt.date = dt.date(2024, 10, 17)
    amount: Decimal = Decimal("1000")
    languages: tuple[str, ...] = ("E", "S")
    target_currencies: tuple[str, ...] = ("USD",)
    as_of: dt.date = dt.date(2024, 10, 17)
    corrected: bool = False


DEFAULT_PARAMS = RunParams()
