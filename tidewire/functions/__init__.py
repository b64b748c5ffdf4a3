"""Column expressions: time parsing, hashing, text cleaning and JSON reading.

All are built from ``pyspark.sql.functions`` so they run inside whole-stage
codegen on the executors.
"""

from tidewire.functions.hashing import uniform_hash
from tidewire.functions.text import numeric_prefix, trim_unicode
from tidewire.functions.time import EVENT_TIME_FORMAT, hour_of_day, parse_event_time

__all__ = [
    "EVENT_TIME_FORMAT",
    "hour_of_day",
    "numeric_prefix",
    "parse_event_time",
    "trim_unicode",
    "uniform_hash",
]
