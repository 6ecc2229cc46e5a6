"""Deterministic hash buckets.

A row's bucket depends only on its key columns, so splits and samples are repeatable, do
not depend on partition layout, and identical rows always land together. The bucket is
the first 8 hex digits of md5('<salt>:<seed>:<key1>:<key2>...') read as an unsigned
integer, modulo ``buckets``; NULL keys and their separators are left out of the text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 10000


def md5_bucket(salt: str, seed: int, *keys: str | Column, buckets: int = BUCKETS) -> Column:
    parts = [F.col(k) if isinstance(k, str) else k for k in keys]
    text = F.concat_ws(":", F.lit(salt), F.lit(str(seed)), *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") % F.lit(buckets)


def md5_bucket_sql(salt: str, seed: int, *keys: str, buckets: int = BUCKETS) -> str:
    """The same bucket as a DuckDB SQL expression, for checking jobs against SQL."""
    args = ", ".join([f"'{salt}'", f"'{seed}'", *keys])
    return f"CAST(('0x' || substr(md5(concat_ws(':', {args})), 1, 8)) AS BIGINT) % {buckets}"
