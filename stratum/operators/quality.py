"""Record quality rules: required fields, strict dates, first-seen ids, report and gate.

A *batch* is a set of rows with a total order. One DataFrame may hold many batches
(one per run, page or file); ``batch_keys`` names the columns that tell them apart and
``order_cols`` gives the order inside a batch. Every rule is a column expression except
the first-seen rule, which is an aggregate (lowest order key per id among valid rows)
joined back: the aggregate combines map-side, so an id repeated a million times costs
one row in the shuffle, and adaptive execution splits a skewed join side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stratum.functions import list_blank, string_blank, valid_date
from stratum.schemas import DEFAULT_MAX_REJECTION_RATE, REQUIRED_FIELDS
from stratum.session import fresh_dir

REASON = "_rejection_reason"
MISSING_PREFIX = "missing_fields:"
INVALID_DATE = "invalid_published_date"
DUPLICATE = "duplicate_in_batch"

class DataQualityError(Exception):
    """Raised when a batch's rejection rate is above its limit."""


def missing_fields(required: Sequence[str] = REQUIRED_FIELDS, list_fields: Sequence[str] = ("authors",)) -> Column:
    """Names of the blank required fields, in the fixed order; [] when none."""
    flags = [
        F.when(list_blank(f) if f in list_fields else string_blank(f), F.lit(f)) for f in required
    ]
    return F.array_compact(F.array(*flags))


def field_and_date_reason() -> Column:
    """The first failing per-row rule: missing fields, then an invalid date; else null."""
    missing = missing_fields()
    return F.when(F.size(missing) > 0, F.concat(F.lit(MISSING_PREFIX), F.array_join(missing, ","))).when(
        ~valid_date("published"), F.lit(INVALID_DATE)
    )


def _order_key(order_cols: Sequence[str]) -> Column:
    cols = list(order_cols)
    return F.col(cols[0]) if len(cols) == 1 else F.struct(*[F.col(c) for c in cols])


def first_seen(
    df: DataFrame,
    batch_keys: Sequence[str] = (),
    order_cols: Sequence[str] = ("seq",),
    id_col: str = "id",
    pre: Column | None = None,
) -> DataFrame:
    """Lowest order key per (batch, id) among rows that pass the per-row rules.

    A single order column is aggregated as itself (hash aggregation); several are
    compared as a struct.
    """
    order = _order_key(order_cols)
    pre = pre if pre is not None else field_and_date_reason()
    return (
        df.where(pre.isNull())
        .groupBy(*batch_keys, id_col)
        .agg(F.min(order).alias("_first"))
    )


def repeated_ids(df: DataFrame, batch_keys: Sequence[str] = (), order_cols: Sequence[str] = ("seq",), id_col: str = "id") -> DataFrame:
    """First order keys of the ids that a batch has more than once, written to the shared folder.

    Only narrow rows are grouped. Since the result is a table of known size, Spark sends it to the
    full rows where it is small, and these stay where they are.
    """
    order = _order_key(order_cols)
    valid = df.where(field_and_date_reason().isNull())
    firsts = valid.groupBy(*batch_keys, id_col).agg(F.min(order).alias("_first"), F.count(F.lit(1)).alias("_rows"))
    path = fresh_dir(df.sparkSession, "repeated")
    repeated = firsts.where(F.col("_rows") > 1).drop("_rows")
    repeated.write.parquet(path)
    return df.sparkSession.read.schema(repeated.schema).parquet(path)


def tag_rejections(
    df: DataFrame,
    batch_keys: Sequence[str] = (),
    order_cols: Sequence[str] = ("seq",),
    id_col: str = "id",
    pre: Column | None = None,
    firsts: DataFrame | None = None,
) -> DataFrame:
    """Add ``_rejection_reason`` (null when clean) and ``is_clean``; all columns kept.

    Rules, first failure wins: blank required fields, invalid date, and an id already
    claimed earlier in the batch by a row that passed the first two rules. ``pre`` may
    give the first two rules' outcome when it was computed earlier, and ``firsts`` the first
    order keys of at least all repeated ids (see ``repeated_ids``).
    """
    pre = pre if pre is not None else field_and_date_reason()
    if firsts is None:
        firsts = first_seen(df, batch_keys, order_cols, id_col, pre)
    order = _order_key(order_cols)
    joined = df.withColumn("_pre", pre).join(firsts, on=[*batch_keys, id_col], how="left")
    reason = F.coalesce(F.col("_pre"), F.when(order > F.col("_first"), F.lit(DUPLICATE)))
    return (
        joined.withColumn(REASON, reason)
        .withColumn("is_clean", F.col(REASON).isNull())
        .select(*df.columns, REASON, "is_clean")
    )


def clean_rows(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("is_clean")).drop(REASON, "is_clean")


def rejected_rows(tagged: DataFrame) -> DataFrame:
    return tagged.where(~F.col("is_clean")).drop("is_clean")


def quality_report(tagged: DataFrame, batch_keys: Sequence[str] = ()) -> DataFrame:
    """total_input, clean_count, rejected_count per batch (one row of zeros when empty)."""
    aggs = [
        F.count(F.lit(1)).alias("total_input"),
        F.count_if(F.col("is_clean")).alias("clean_count"),
        F.count_if(~F.col("is_clean")).alias("rejected_count"),
    ]
    if batch_keys:
        return tagged.groupBy(*batch_keys).agg(*aggs)
    return tagged.agg(*aggs)


def report_rule(reason: Column) -> Column:
    """The report's rule name for a row's rejection reason."""
    return (
        F.when(reason.startswith(MISSING_PREFIX), F.lit("missing_fields"))
        .when(reason == INVALID_DATE, F.lit("invalid_date"))
        .otherwise(reason)
    )


def rejection_breakdown(tagged: DataFrame, batch_keys: Sequence[str] = ()) -> DataFrame:
    """Rejected rows per report rule; rules without rejections are absent."""
    return (
        tagged.where(~F.col("is_clean"))
        .groupBy(*batch_keys, report_rule(F.col(REASON)).alias("rule"))
        .agg(F.count(F.lit(1)).alias("rejected"))
    )


def gate_verdict(report: DataFrame, limit: float | Column = DEFAULT_MAX_REJECTION_RATE) -> DataFrame:
    """Add rejection_rate (null for an empty batch) and passed (false when rate > limit)."""
    lim = limit if isinstance(limit, Column) else F.lit(float(limit))
    rate = F.try_divide(F.col("rejected_count").cast("double"), F.col("total_input").cast("double"))
    return report.withColumn("rejection_rate", rate).withColumn(
        "passed", F.coalesce(~(F.col("rejection_rate") > lim), F.lit(True))
    )


def require_passed(verdict: Row) -> None:
    """Stop a load whose ``gate_verdict`` row did not pass."""
    if not verdict["passed"]:
        counts = f"{verdict['rejected_count']} of {verdict['total_input']} entries"
        raise DataQualityError(f"batch not landed: {counts} were rejected, a share of {verdict['rejection_rate']:.3f}")
