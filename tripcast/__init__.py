"""Trip and weather analytics on Spark.

The package cleans monthly taxi trip files, flattens landed weather documents,
joins the two by hour and builds warehouse tables and reports from them. Every
transformation is a DataFrame function made of built-in Spark expressions, so
Catalyst can push filters into the Parquet scans, prune columns and plan the
shuffles.

Layout:

* ``functions``  column expressions (durations, bands, labels, JSON checks)
* ``sources``    readers for trip files, processed folders and weather landings
* ``operators``  reusable DataFrame operators: checks, dedup, joins, sinks
* ``plans``      the table builders, reports and the warehouse refresh
* ``streaming``  incremental weather ingest with Structured Streaming
"""

__version__ = "0.1.0"
