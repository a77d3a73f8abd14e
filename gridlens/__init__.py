"""gridlens: electricity-grid telemetry analytics on Apache Spark.

The library loads meter readings from history CSV exports and a JSON message
stream into tables keyed by ``(region, timestamp)``, flags anomalies with the
same rules in batch and streaming, fits and scores linear consumption models,
and computes regional reports over whole tables.

Layout:

* ``gridlens.functions``  - Column builders (rules, calendar, measures, text)
* ``gridlens.operators``  - DataFrame -> DataFrame operators
* ``gridlens.sources``    - readers and writers (Parquet, CSV, JSON, Kafka)
* ``gridlens.streaming``  - Structured Streaming jobs
* ``gridlens.models``     - MLlib and distributed model jobs
* ``gridlens.plans``      - end-to-end jobs over a folder of tables
"""

__version__ = "0.1.0"
