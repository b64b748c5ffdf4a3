"""Event-time parsing for the impression log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time format of the impression log, e.g. "11/5/2026 9:07:44 PM".
EVENT_TIME_FORMAT = "M/d/yyyy h:mm:ss a"


def parse_event_time(text: Column | str, fmt: str = EVENT_TIME_FORMAT) -> Column:
    """Text to timestamp (session zone, which jobs pin to UTC); null when it does not parse.

    Impossible dates, 24-hour times without AM/PM and free text all give null
    instead of failing the job.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.try_to_timestamp(col, F.lit(fmt))


def hour_of_day(ts: Column | str) -> Column:
    """Fractional hour of the day in UTC: 09:30 is 9.5. Null stays null.

    Uses ``pmod`` so times before 1970 still give an hour in [0, 24).
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.pmod(F.unix_seconds(col), F.lit(86400)).cast("double") / F.lit(3600.0)
