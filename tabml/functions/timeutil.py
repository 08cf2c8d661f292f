"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_instant(year: int, month: int = 1, day: int = 1) -> Column:
    """The instant at midnight UTC of a calendar day, as a timestamp literal."""
    return F.lit(dt.datetime(year, month, day, tzinfo=dt.timezone.utc))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.to_utc_timestamp(c, F.current_timezone()))
