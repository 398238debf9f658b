"""tracklake: exercise-telemetry analytics on Apache Spark.

The package turns the raw inputs of a training-simulation lakehouse (binary DIS
and protobuf captures, PDF documents, catalog manifests, collector event logs,
service logs and job histories) into queryable tables with DataFrame, Spark SQL
and Structured Streaming jobs.

Layout:

* ``sources``    readers and writers: file listings, catalog tables, CSV logs,
                 the partitioned warehouse and capture export.
* ``functions``  column-expression and Arrow/NumPy helpers shared by operators.
* ``operators``  DataFrame -> DataFrame transformations (decoding, geodesy,
                 catalog rules, sessions, metrics, analytics).
* ``plans``      multi-step jobs: ingest, health run, catalog replay.
* ``streaming``  Structured Streaming versions of the collector jobs.
* ``jobs``       one function per named job, taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
