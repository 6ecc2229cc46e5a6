"""Cut a large table down before a join on an integer key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 20


def likely_matches(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``table`` whose ``key`` may occur in ``keys``: no match is lost, some others stay.

    Keys are compared by their remainder, so at most SLOTS numbers are broadcast however many keys there are. The exact
    join that follows then shuffles few other rows.
    """
    slot = F.pmod(F.col(key), F.lit(SLOTS))
    slots = keys.select(slot.alias("_slot")).distinct()
    return table.withColumn("_slot", slot).join(F.broadcast(slots), "_slot", "left_semi").drop("_slot")
