"""faregrid: trip-record loading and analytics on Spark.

The package turns monthly taxi-trip files and small reference tables into
queryable tables and answers time- and zone-based questions about them.
Everything is expressed with Spark DataFrame operations so that the same code
runs on a laptop session and on a large cluster:

* ``functions`` -- column expressions (timestamp and double text, MD5 trip keys,
  missing-value handling, guarded casts).
* ``sources``   -- CSV and Parquet readers (typed by name, inferred, strict
  positional, quoted), monthly file selection, row positions and file names.
* ``sinks``     -- Parquet folders, catalog tables and JDBC tables.
* ``operators`` -- filters, zone joins, aggregates, ordering and keyed merges.
* ``plans``     -- end-to-end jobs: trip analytics, bulk loads, keyed monthly
  loads, employee upserts, audits and file validation.
* ``streaming`` -- restartable file-landing streams for the keyed loads.
"""

__version__ = "0.1.0"
