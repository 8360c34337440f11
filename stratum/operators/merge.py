"""Type-1 upsert of a deduplicated batch into a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_upsert(target: DataFrame, source: DataFrame, key: str = "paper_id") -> DataFrame:
    """Every target row whose key is not in the source, plus every source row.

    A matched key takes the source row whole, nulls included; new keys are inserted;
    nothing is deleted. Null keys never match. The source must hold one row per key
    (see ``key_dedup``). Only the source's key column takes part in the anti join, so
    adaptive execution broadcasts it when the batch is small and leaves the target
    unshuffled.
    """
    source_keys = source.select(key).where(F.col(key).isNotNull())
    kept = target.join(source_keys, on=key, how="left_anti")
    return kept.unionByName(source.select(*target.columns))
