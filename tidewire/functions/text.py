"""Text cleaning that matches what the web form does to its inputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Longest leading decimal number after leading white space: sign, digits,
# fraction and exponent, as a browser's parseFloat reads it.
_NUMBER_PREFIX = r"^(?U)\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space (space, tab, CR, LF, NBSP, ...)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def numeric_prefix(c: Column | str) -> Column:
    """The numeric prefix of a text as a double; 0.0 when there is none."""
    raw = F.regexp_extract(_col(c), _NUMBER_PREFIX, 1)
    return F.coalesce(F.when(raw != "", raw.try_cast("double")), F.lit(0.0))
