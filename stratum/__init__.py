"""stratum: incremental, quality-checked paper-metadata pipelines on Apache Spark.

The package turns landed search results, Atom feed pages and bronze JSON files into a
keyed silver table and two gold tables, using only the DataFrame, SQL and Structured
Streaming APIs:

* ``functions``  column rules (blank checks, strict dates, paper keys, list joins)
* ``operators``  DataFrame -> DataFrame steps (quality split, dedup, upsert, trends)
* ``sources``    readers and writers (feed XML, bronze JSON, sinks, table catalog)
* ``plans``      multi-step jobs (load cursor, incremental ingest, run replay, gold)
* ``streaming``  the bronze -> silver stream and its per-batch upsert
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
