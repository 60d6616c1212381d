"""thermalake: batch and streaming ETL for sensor readings and nested documents on Apache Spark.

The package turns raw temperature readings, uploaded CSV files and JSON/XML documents into clean,
typed tables and reports, and loads them into partitioned Spark tables or JDBC databases.

Layout:

* ``functions`` -- Column -> Column helpers (missing tokens, strict parsing, label normalisation, CSV text).
* ``sources``   -- readers for document columns, uploaded CSV lines and Parquet tables.
* ``operators`` -- DataFrame -> DataFrame building blocks (validation, aggregates, exact percentiles,
  flattening, table loads, sinks, models).
* ``plans``     -- end-to-end jobs composed from the operators.
* ``streaming`` -- Structured Streaming versions of the readings, file-ingest and reload jobs.
"""

__version__ = "0.1.0"
