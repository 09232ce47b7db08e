"""alertlake: incremental analytics for gunshot-detection alerts on Spark.

The library loads alert feeds (JSON pages, landed feed records, CSV export files)
into a day-partitioned raw table, enriches alerts with calendar features and
same-day homicide counts from a crime table, and upserts the result into a
day-partitioned clean table one date window at a time, as batch jobs or with
Structured Streaming.

Layout:

* ``schemas``     declared table schemas and field-list handling
* ``functions``   column expressions (casts, street keys, labels)
* ``operators``   reusable DataFrame -> DataFrame steps
* ``sources``     readers, writers and the partitioned table abstraction
* ``plans``       the jobs composed from operators (normalize, enrich, ingest, curate, reports)
* ``streaming``   Structured Streaming versions of ingest and curate
* ``entrypoints`` each job bound to a folder of input tables, with default parameters
"""

__version__ = "0.1.0"
