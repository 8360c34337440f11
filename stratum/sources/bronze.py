"""Reading landed bronze JSON files: indented arrays or JSON Lines, with quarantine.

Input is a DataFrame with one row per file: ``file_path``, ``layout`` ('array' or
'lines') and ``content`` (the whole text); any other columns ride along. That shape
comes either from a table of landed files or from a whole-text file stream, so batch
and stream share this code.

Every file is parsed into VARIANT values (Spark's semi-structured type), which keeps
each JSON value's exact type. That lets a wrongly typed field (a number where text is
expected, a string where a list is expected) be told apart from a good one, something
a fixed-schema JSON read hides by turning numbers into text or records into nulls.

Quarantine units:
* ``unparseable_file``  an array file that does not parse (position null, raw = content)
* ``unparseable_line``  a non-empty line of a lines file that is not a JSON object
                        (position = its rank among non-empty lines, raw = the line)
* ``wrong_type``        a record with a field of the wrong JSON type
                        (position = record position, raw = the record as JSON)
Empty files and ``[]`` give nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.functions import trim_white

STRING_FIELDS = ["id", "title", "summary", "published", "primary_category"]
LIST_FIELDS = ["authors", "categories"]
SCAN_COLUMNS = ["file_path", "position", "id", "title", "summary", "authors", "published", "primary_category", "categories"]
QUARANTINE_COLUMNS = ["file_path", "position", "reason", "raw"]

# JSON types a field may hold: text fields take a string or null; list fields take
# null or a list whose items are strings or nulls.
_STRING_OK = ("STRING", "VOID")
_LIST_OK = ("VOID", "ARRAY<STRING>", "ARRAY<VOID>")


# First character that is not white space (same class as the blank rule).
_FIRST_TEXT = r"(?U)\A[\s\x1c-\x1f]*([^\s\x1c-\x1f])"


def first_text_char(content: Column) -> Column:
    """The first non-white character of a text, '' when there is none (no copy of the text)."""
    return F.regexp_extract(content, _FIRST_TEXT, 1)


def detect_layout(content: Column) -> Column:
    """'array' when the first non-blank character is '[', else 'lines'."""
    return F.when(first_text_char(content) == "[", F.lit("array")).otherwise(F.lit("lines"))


def _field_type(name: str) -> Column:
    return F.expr(f"schema_of_variant(variant_get(rec, '$.{name}'))")


def _record_ok() -> Column:
    checks = [F.expr("schema_of_variant(rec)").startswith("OBJECT")]
    for f in STRING_FIELDS:
        t = _field_type(f)
        checks.append(t.isNull() | t.isin(*_STRING_OK))
    for f in LIST_FIELDS:
        t = _field_type(f)
        checks.append(t.isNull() | t.isin(*_LIST_OK))
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & c
    return F.coalesce(ok, F.lit(False))


#: JSON as its standard has it. Each record of an array becomes a VARIANT of its own, since one has a size limit.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def spread_files(files: DataFrame) -> DataFrame:
    """Spread whole files over the cluster's cores when the source packs them into fewer splits.

    A whole-text file cannot be split, and small files are packed many to a split, so a
    handful of splits can leave most cores idle while JSON is parsed. Only then are the
    files hash-partitioned by path; a source that already yields enough splits is left as is.
    """
    cores = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() >= cores:
        return files
    return files.repartition(cores, "file_path")


def _is_object(v: Column) -> Column:
    return F.coalesce(F.call_function("schema_of_variant", v).startswith("OBJECT"), F.lit(False))


def whole_json(text: Column, kind: str) -> Column:
    """``text`` parsed as one JSON value of type ``kind``; null when it is not exactly that.

    Spark's JSON reader stops after the first value. A closing value that the text cannot
    hold, its own hash, is put after it here: where that is not found in second place, the
    text ended early, went on, or held several values.
    """
    mark = F.xxhash64(text)
    inner, last = ("variant", mark.cast("string")) if kind == "variant" else (kind, F.concat(F.lit("["), mark.cast("string"), F.lit("]")))
    both = F.from_json(F.concat(F.lit("["), text, F.lit(","), last, F.lit("]")), f"array<{inner}>", STRICT_JSON)
    end = F.get(both, F.lit(1)) if kind == "variant" else F.get(F.get(both, F.lit(1)), F.lit(0))
    return F.when(F.try_variant_get(end, "$", "bigint") == mark, F.get(both, F.lit(0)))


def parsed_units(files: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per record or unparseable unit, before the records' fields are checked.

    Columns: the file's own columns except ``content`` and ``layout``, then
    ``position``, ``kind`` ('record' or a quarantine reason), ``raw`` and ``rec`` (the
    record as VARIANT). Each file is parsed once: one projection builds the file's
    units as an array, one explode turns them into rows. With ``keep_empty`` a file that
    holds nothing gives one row too, whose ``kind`` is null.
    """
    extra = [c for c in files.columns if c not in ("content", "layout")]
    content = F.col("content")
    has_text = content.isNotNull() & (first_text_char(content) != "")
    is_array = F.col("layout") == "array"
    unit_type = "struct<position:int, kind:string, raw:string, rec:variant>"

    staged = (files if keep_empty else files.where(has_text)).select(
        *extra,
        "content",
        "layout",
        F.when(is_array, whole_json(content, "array<variant>")).alias("_arr"),
        F.when(
            ~is_array,
            F.transform(
                F.filter(F.split(content, "\n"), lambda line: trim_white(line) != ""),
                lambda line: F.regexp_replace(line, "\r\\z", ""),
            ),
        ).alias("_lines"),
    ).select(
        *extra,
        "content",
        "layout",
        "_arr",
        F.transform("_lines", lambda line: F.struct(line.alias("line"), whole_json(line, "variant").alias("v"))).alias("_parsed"),
    )
    array_units = F.transform(
        "_arr",
        lambda rec, i: F.struct(
            (i + 1).cast("int").alias("position"),
            F.lit("record").alias("kind"),
            F.lit(None).cast("string").alias("raw"),
            rec.alias("rec"),
        ),
    )
    broken_file = F.array(
        F.struct(
            F.lit(None).cast("int").alias("position"),
            F.lit("unparseable_file").alias("kind"),
            F.col("content").alias("raw"),
            F.lit(None).cast("variant").alias("rec"),
        )
    )
    line_units = F.transform(
        "_parsed",
        lambda x, i: F.struct(
            (i + 1).cast("int").alias("position"),
            F.when(_is_object(x["v"]), F.lit("record")).otherwise(F.lit("unparseable_line")).alias("kind"),
            F.when(~_is_object(x["v"]), x["line"]).alias("raw"),
            F.when(_is_object(x["v"]), x["v"]).alias("rec"),
        ),
    )
    units = (
        F.when(~has_text, F.lit(None))
        .when(is_array & F.col("_arr").isNull(), broken_file)
        .when(is_array, array_units)
        .otherwise(line_units)
        .cast(f"array<{unit_type}>")
    )
    explode = F.explode_outer if keep_empty else F.explode
    return staged.select(*extra, explode(units).alias("_u")).select(*extra, "_u.*")


def bronze_units(files: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per record or quarantined unit: ``parsed_units`` with wrongly typed records set aside."""
    exploded = parsed_units(files, keep_empty)
    extra = [c for c in exploded.columns if c not in ("position", "kind", "raw", "rec")]
    checked = exploded.withColumn("_ok", F.when(F.col("kind") == "record", _record_ok()))
    wrong = F.col("_ok") == F.lit(False)
    return checked.select(
        *extra,
        "position",
        F.when(wrong, F.lit("wrong_type")).otherwise(F.col("kind")).alias("kind"),
        F.when(wrong, F.to_json(F.col("rec"))).otherwise(F.col("raw")).alias("raw"),
        F.when(wrong, F.lit(None).cast("variant")).otherwise(F.col("rec")).alias("rec"),
    )


def records_of(units: DataFrame) -> DataFrame:
    """The readable records with the seven record columns (missing keys give null)."""
    extra = [c for c in units.columns if c not in ("position", "kind", "raw", "rec")]
    fields = [F.expr(f"variant_get(rec, '$.{f}', 'string')").alias(f) for f in ("id", "title", "summary")]
    return units.where(F.col("kind") == "record").select(
        *extra,
        "position",
        *fields,
        F.expr("variant_get(rec, '$.authors', 'array<string>')").alias("authors"),
        F.expr("variant_get(rec, '$.published', 'string')").alias("published"),
        F.expr("variant_get(rec, '$.primary_category', 'string')").alias("primary_category"),
        F.expr("variant_get(rec, '$.categories', 'array<string>')").alias("categories"),
    )


def quarantine_of(units: DataFrame) -> DataFrame:
    extra = [c for c in units.columns if c not in ("file_path", "position", "kind", "raw", "rec")]
    return units.where(F.col("kind") != "record").select(
        "file_path", "position", F.col("kind").alias("reason"), "raw", *extra
    )


def bronze_json_scan(files: DataFrame) -> DataFrame:
    """One row per readable record: file_path, position and the seven record columns."""
    return records_of(bronze_units(files)).select(*SCAN_COLUMNS)
