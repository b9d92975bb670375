"""indicata: a Spark-native engine that turns raw literacy measurements into trusted
indicator tables.

The package is organised by role:

- ``functions``: column-level helpers (rounding, code decoding, hashing, risk bands).
- ``sources``: readers and writers (raw tables, delivered CSV text, the partitioned lake,
  the SQL catalog).
- ``operators``: DataFrame-to-DataFrame building blocks (quality checks, audits,
  aggregates, ranking, profiling, snapshots, models).
- ``plans``: the bronze, silver and gold layers, the gold views, reports and the jobs
  that run them end to end.
- ``streaming``: decoding, classifying and storing the measurement message log with
  Structured Streaming, and publishing tables as messages.

``indicata.jobs.JOBS`` names every job; each takes ``(spark, data_dir)`` and returns a
DataFrame, and ``python -m indicata run NAME DATA_DIR`` runs one from the command line.

Every job is expressed with the DataFrame API so Catalyst plans it; no operator pulls
row data to the driver.
"""

__version__ = "0.1.0"
