"""Fixed schemas of the paper pipeline's layers."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven columns of a paper record, as landed in bronze, in this order.
RECORD_COLUMNS = ["id", "title", "summary", "authors", "published", "primary_category", "categories"]

# Fields a record must carry, in the order they are reported when blank.
REQUIRED_FIELDS = ["id", "title", "authors", "published"]

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("authors", T.ArrayType(T.StringType())),
        T.StructField("published", T.StringType()),
        T.StructField("primary_category", T.StringType()),
        T.StructField("categories", T.ArrayType(T.StringType())),
    ]
)

# Columns silver adds to a record, then the micro-batch number.
SILVER_DERIVED = ["published_ts", "year_month", "paper_id", "authors_str", "categories_str", "ingested_at"]
SILVER_COLUMNS = RECORD_COLUMNS + SILVER_DERIVED + ["batch_id"]

TRENDS_COLUMNS = ["year_month", "primary_category", "paper_count", "unique_papers"]

ENRICHED_COLUMNS = [
    "paper_id",
    "title",
    "summary",
    "authors_str",
    "primary_category",
    "categories_str",
    "published_ts",
    "year_month",
    "ingested_at",
]

# Cursor written before any load has run.
DEFAULT_CURSOR = "2024-01-01T00:00:00Z"

# Default rejection limit of the quality gate.
DEFAULT_MAX_REJECTION_RATE = 0.2
