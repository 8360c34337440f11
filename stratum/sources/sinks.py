"""Landing clean batches in bronze and rejected rows in quarantine, as JSON.

Bronze and quarantine are sibling folders: silver streams ``bronze/`` only, so rejects
never reach it. A batch's folder is ``<phrase with _ for spaces>_<label>``; the label is
the run id with ':' and '+' made safe for paths. Writes replace the batch's folder, so
rerunning a load replaces its batch instead of adding a second copy. Jobs that land
many runs at once write one partitioned dataset (``batch=<folder>``) with dynamic
partition overwrite, which replaces exactly the batches being written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.sources.tables import observed_write

#: Nulls are written, and times keep their microseconds.
JSON_OPTIONS = {"ignoreNullFields": "false", "encoding": "UTF-8", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def batch_label(run_id: str) -> str:
    return run_id.replace(":", "-").replace("+", "-")


def batch_folder(phrase: str, label: str) -> str:
    return f"{phrase.replace(' ', '_')}_{label}"


def batch_folder_col(phrase: Column, run_id: Column) -> Column:
    """The same folder name as a column, for jobs that land many runs in one write."""
    label = F.translate(run_id, ":+", "--")
    return F.concat(F.regexp_replace(phrase, " ", "_"), F.lit("_"), label)


def land_batch(df: DataFrame, path: str) -> int:
    """Write one batch as UTF-8 JSON with nulls kept, replacing what the folder held."""
    return observed_write(df, path, mode="overwrite", fmt="json", options=JSON_OPTIONS)


def land_batches(df: DataFrame, root: str, batch_col: str = "batch") -> int:
    """Write many batches at once, replacing only the batch folders present in ``df``.

    Rows are rebalanced on the batch column (see ``observed_write``), so a folder gets
    few files rather than one per task.
    """
    return observed_write(df, root, mode="overwrite", fmt="json", options=JSON_OPTIONS, partition_by=[batch_col])


def bronze_path(root: str, folder: str) -> str:
    return f"{root}/bronze/{folder}"


def quarantine_path(root: str, folder: str) -> str:
    return f"{root}/rejected/{folder}_rejected"
