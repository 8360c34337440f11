"""The audit of silver writes, on small files made up for the test."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from stratum.session import apply_job_conf
from stratum.streaming import silver as st


def _files(spark, *numbers):
    rows = [
        (
            f"bronze/papers/{n}.json",
            dt.datetime(2025, 1, 1 + n),
            "array",
            json.dumps([{"id": f"http://papers.example.org/abs/2501.000000{n}v1", "title": "A title", "authors": ["A. Name"], "published": "2025-01-01T00:00:00Z"}]),
        )
        for n in numbers
    ]
    return spark.createDataFrame(rows, "file_path string, modified_at timestamp, layout string, content string")


def test_replayed_writes_leave_the_audit_as_it_is(spark, tmp_path):
    apply_job_conf(spark)
    lake = st.Lake(str(tmp_path / "lake"))
    write = st.silver_writer(spark, lake)
    first = _files(spark, 0, 1)
    write(first, 0)
    write(_files(spark, 2), 1)
    audit = st.read_audit(spark, lake).collect()
    assert sorted((r["batch_id"], r["operation"], r["rows_written"]) for r in audit) == [(0, "create", 1), (1, "merge", 1), (2, "merge", 1)]
    write(first, 0)
    assert sorted(st.read_audit(spark, lake).collect()) == sorted(audit)


def test_each_batch_folder_has_one_file(spark, tmp_path):
    """Making small files takes most of a large backlog's time, so none is made that isn't needed."""
    apply_job_conf(spark)
    lake = st.Lake(str(tmp_path / "lake"))
    write = st.silver_writer(spark, lake)
    files = _files(spark, 0, 1, 2).withColumn("content", F.when(F.col("file_path").endswith("/1.json"), " ").otherwise(F.col("content")))
    for _ in range(2):  # the same when replayed
        write(files, 0)
        assert {f: len(os.listdir(f"{lake.silver}/{f}")) for f in os.listdir(lake.silver) if "=" in f} == {"batch_id=0": 1, "batch_id=2": 1}
    log = st.file_log(spark, lake).select("file_path", "records", "batch_id").collect()
    assert sorted(map(tuple, log)) == [("bronze/papers/0.json", 1, 0), ("bronze/papers/1.json", 0, 1), ("bronze/papers/2.json", 1, 2)]


def test_quarantine_names_each_rows_batch(spark, tmp_path):
    apply_job_conf(spark)
    lake = st.Lake(str(tmp_path / "lake"))
    # Made-up broken files; the last row lies as older lakes kept it, in a folder named for its batch.
    broken = _files(spark, 0, 1).withColumn("content", F.lit("[{"))
    st.silver_writer(spark, lake)(broken, 0)
    assert len([p for p in os.listdir(lake.quarantine) if "=" in p]) == 1
    old = spark.createDataFrame([("bronze/old.json", "unparseable_file", 7)], "file_path string, reason string, batch_id int")
    old.write.mode("append").partitionBy("batch_id").json(lake.quarantine)
    rows = [(r["file_path"], r["batch_id"]) for r in st.read_quarantine(spark, lake).collect()]
    assert sorted(rows) == [("bronze/old.json", 7), ("bronze/papers/0.json", 0), ("bronze/papers/1.json", 1)]


def test_a_backlog_of_thousands_of_files_is_one_micro_batch(spark, tmp_path):
    """A micro-batch's fixed work is paid once for a backlog, not again for every few thousand files."""
    apply_job_conf(spark)
    landing, lake = tmp_path / "landing", st.Lake(str(tmp_path / "lake"))
    landing.mkdir()
    for n in range(8200):
        (landing / f"{n}.json").write_text("[]")
    st.run_bronze_to_silver(spark, str(landing), lake, str(tmp_path / "checkpoint"))
    log = st.file_log(spark, lake).agg(F.countDistinct("epoch"), F.countDistinct("batch_id"), F.max("batch_id"))
    assert tuple(log.first()) == (1, 8200, 8199)
