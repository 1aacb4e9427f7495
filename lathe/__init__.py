"""lathe: Spark-native jobs for tool-wear signal captures and league statistics.

The package is organised by layer:

* ``lathe.functions``  - column expressions (validation rules, parsers, time conversions).
* ``lathe.operators``  - ``DataFrame -> DataFrame`` transformations that compose with ``df.transform``.
* ``lathe.sources``    - readers and writers: parquet tables, text trees, catalog tables, JDBC, message sinks.
* ``lathe.streaming``  - Structured Streaming jobs (ingest, running aggregates, per-batch outputs).
* ``lathe.plans``      - end-to-end jobs that read a folder of tables and return a result DataFrame.

Every transformation is a lazy Spark plan: nothing is collected to the driver, no RDDs, and
no row-at-a-time Python UDFs.
"""

__version__ = "0.1.0"
