"""Array files of odd forms and sizes, made up for the test."""

from pyspark.sql import functions as F

from stratum.sources import bronze


def test_large_array_files_give_all_records(spark):
    record = """concat('{"id":"', i, '","summary":"', repeat('x', 1000000), '"}')"""
    content = F.expr(f"concat('[', array_join(transform(sequence(1, 140), i -> {record}), ','), ']')")
    files = spark.range(1).select(F.lit("large.json").alias("file_path"), F.lit("array").alias("layout"), content.alias("content"))
    found = bronze.bronze_json_scan(files).agg(F.count("id"), F.max("position"), F.sum(F.length("summary")))
    assert tuple(found.first()) == (140, 140, 140_000_000)


def test_only_standard_json_is_read(spark):
    texts = ["[{'id':'a'}]", '[{"id":NaN}]', '[{"id":"a"}', '[{"id":"a"}]']
    files = spark.createDataFrame([(str(i), "array", t) for i, t in enumerate(texts)], "file_path string, layout string, content string")
    kinds = dict(bronze.bronze_units(files).select("file_path", "kind").collect())
    assert kinds == {"0": "unparseable_file", "1": "unparseable_file", "2": "unparseable_file", "3": "record"}


def test_nothing_after_the_first_value_is_lost(spark):
    whole, broken = '[{"id":"a"}]', ['[{"id":"a"}][{"id":"b"}]', '[{"id":"a"}] junk', '[{"id":"a"}]]', '[{"id":"a"}],[{"id":"b"}]', '{"id":"a"}']
    lines = ['{"id":"a"} junk', '{"id":"a"}{"id":"b"}', '{"id":"a"}}', '{"id":"a"},{"id":"b"}', '{"id":"a"}']
    rows = [(str(i), "array", t) for i, t in enumerate([whole, *broken])] + [("lines", "lines", "\n".join(lines))]
    files = spark.createDataFrame(rows, "file_path string, layout string, content string")
    units = {(r["file_path"], r["position"]): (r["kind"], r["raw"]) for r in bronze.bronze_units(files).collect()}
    assert units.pop(("0", 1)) == ("record", None) and units.pop(("lines", 5)) == ("record", None)
    assert units == {(str(i), None): ("unparseable_file", t) for i, t in enumerate(broken, 1)} | {
        ("lines", i): ("unparseable_line", t) for i, t in enumerate(lines[:4], 1)
    }
