"""A portable uniform hash for reproducible splits and fallback scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_hash(seed: int | str, *keys: Column | str) -> Column:
    """u(seed, k1, ..., kn) in [0, 1).

    The MD5 of the UTF-8 text ``seed|k1|...|kn``; its first 8 hex digits read
    as an unsigned integer and divided by 2^32. It depends only on the values,
    never on partitioning or row order, so any engine can reproduce it.
    """
    parts = [F.lit(str(seed))] + [(F.col(k) if isinstance(k, str) else k).cast("string") for k in keys]
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint").cast("double") / F.lit(4294967296.0)
