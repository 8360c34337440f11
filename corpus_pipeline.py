"""From raw documents to packed training sequences, in five stages.

Each stage gets what the one before it kept, written as Parquet and read again. All but the last
return the columns of ``documents``, with n_chars kept in step with the text. Stages keep rows
with null ids or texts unless their rule says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import near_duplicates, packing, quality_rules, secret_scan, shared_passages
from stratum.llm.tables import documents, saved
from stratum.session import read_table

#: Follows each document in the packed sequences.
END_ID = 0


def _narrow(docs: DataFrame) -> DataFrame:
    """Id and text for an operator, which may add columns of any name; the row goes along as a whole."""
    return docs.select("doc_id", "text", F.struct(*[F.col(_quoted(c)) for c in docs.columns]).alias("_row"))


def _quoted(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def _rows(narrow: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows that went along, with the text as it is now and n_chars, where it exists, counted anew."""
    now = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        now["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return narrow.select(*[now.get(c, F.col("_row").getField(c)).alias(c) for c in docs.columns])


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive, or that a learned quality rule rejects."""
    judged = quality_rules.judge(_narrow(docs), read_table(spark, data_dir, "labels"))
    return judged.where("kept").select("_row.*")


def _first_ones(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """Leave out the ids in ``copies``, and all but one of the rows that share both id and text.

    Texts without words are not compared. Repeated ids are found on the ids alone; only their rows
    are then grouped by text. All marks of an id join at once, so the texts are shuffled only once.
    """
    repeated = docs.groupBy(F.col("doc_id").alias("_id")).agg((F.count("*") > 1).alias("_repeated")).where("_repeated")
    marks = repeated.withColumn("_copy", F.lit(False)).union(copies.where("doc_id is not null").select("doc_id", F.lit(False), F.lit(True)))
    marks = marks.groupBy("_id").agg(F.max("_repeated").alias("_repeated"), F.max("_copy").alias("_copy"))
    rows = docs.join(marks, F.col("doc_id").eqNullSafe(F.col("_id")), "left").where(~F.coalesce("_copy", F.lit(False)))
    compared = F.coalesce(F.when(F.col("_repeated"), F.col("text").rlike(r"[^\x20\x09-\x0D]")), F.lit(False))
    return rows.where(~compared).union(rows.where(compared).dropDuplicates(["doc_id", "text"])).drop("_id", "_repeated", "_copy")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, and of repeated rows one."""
    return _first_ones(docs, near_duplicates.near_duplicate_groups(docs.select("doc_id", "text")).where("not kept"))


def cut_shared_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has."""
    return _rows(shared_passages.remove_shared_passages(_narrow(docs)), docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    forest = secret_scan.train(secret_scan.labelled_findings(docs.select("text")))
    return _rows(secret_scan.redact(_narrow(docs), forest), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the documents and pack them into sequences: one row per piece, with its ids."""
    return packing.pack_documents(docs, end_id=END_ID)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("shared passages", cut_shared_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``data_dir``."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
