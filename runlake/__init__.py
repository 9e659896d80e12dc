"""runlake: agent-run logs from landing files to validated tables and reliability KPIs.

The library is a set of DataFrame functions plus a few jobs that compose them:

* ``sources``    read landing text files and Parquet tables, write them back
* ``functions``  column-level building blocks: payload schemas, record keys, rules
* ``operators``  DataFrame -> DataFrame transforms: parse, tag, split, dedup, merge, metrics
* ``plans``      named queries and jobs over a folder of tables
* ``streaming``  Structured Streaming variants of ingest, clean and the running metrics

Every transform is expressed with built-in Spark SQL functions so that Catalyst can
push filters and projections into the scans and keep the work inside whole-stage codegen.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
