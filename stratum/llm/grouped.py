"""Groups of rows from partitions that are sorted by a key."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each key in turn. keys: integer columns by which the rows are sorted, never null.

    Only for groups of bounded size: one is held at a time.
    """
    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        values = np.stack([batch.column(k).to_numpy() for k in keys])
        cuts = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(0)) + 1).tolist(), len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            key = values[:, a].tolist()
            if waiting and key != last:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(a, b - a))
            last = key
    if waiting:
        yield pa.Table.from_batches(waiting)


def beside(members: DataFrame, references: DataFrame, most: int) -> DataFrame:
    """Bring references and their members together, with about ``most`` members at most in a group.

    Both have a column ``ref`` and otherwise the same columns. Large groups are split by a column
    ``part``, and their references are repeated for each part. The result is partitioned and
    sorted by ref and part; ``is_reference`` tells the two apart.
    """
    parts = members.groupBy("ref").agg(F.ceil(F.count("*") / most).cast("int").alias("parts"))
    others = [c for c in members.columns if c != "ref"]
    split = members.join(parts, "ref").withColumn("part", F.pmod(F.xxhash64(*others), F.col("parts")).cast("int"))
    copies = references.join(parts, "ref").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rows = [x.select("ref", "part", F.lit(kind).alias("is_reference"), *others) for x, kind in ((split, False), (copies, True))]
    return rows[0].unionByName(rows[1]).repartition("ref", "part").sortWithinPartitions("ref", "part")
