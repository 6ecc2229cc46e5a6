"""shelfrank: build and evaluate book recommenders from reader ratings on Spark.

The package is a set of DataFrame-in, DataFrame-out operators grouped as

- ``sources``    table scans, CSV export parsing, versioned Parquet outputs, factor models
- ``functions``  column expressions (hash buckets, strict integer parsing, ranking metrics)
- ``operators``  cleaning, splitting, skew-safe numbering, encoding, top-k scoring, ALS, WARP
- ``plans``      end-to-end jobs that read the rating tables and return result tables
- ``streaming``  Structured Streaming jobs over shelf events and export-file arrivals

Every job takes the session and the folder holding the tables; nothing is collected
to the driver except scalars and small parameter tables.
"""

__version__ = "0.1.0"
