"""logtide: access-log analytics for a web forum, written as Spark jobs.

The library turns Common Log Format lines into cleaned hits, daily KPIs
(page views, registration-page requests, distinct IPs, single-hit IPs), a
detail table keyed by IP and day, and exports of the daily summary. Every
operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst can push filters into the Parquet scan, prune
columns and keep the work inside whole-stage code generation.

Subpackages:

* ``functions``  column expressions (log-line parsing, URL rules, dates)
* ``operators``  DataFrame transformations (parse, clean, KPIs, detail, lookups)
* ``sources``    readers and writers (tables, text logs, detail store, exports)
* ``streaming``  Structured Streaming jobs over a watched spool folder
* ``plans``      end-to-end jobs and the named queries over a folder of tables
"""

__version__ = "0.1.0"
