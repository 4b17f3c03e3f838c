"""stayscope: location-based rental price analytics on Spark.

The library cleans raw listing, business and incident data, enriches every
listing with neighbourhood statistics through a grid-partitioned radius join,
trains and evaluates price regressors with Spark ML, prices whole tables of
new locations and searches listings by neighbourhood criteria.

Layout:

* ``functions``  column expressions (distance, money, categories, CSV lines)
* ``sources``    table readers and writers (Parquet, JSON lines, CSV, TSV)
* ``operators``  reusable DataFrame operators (radius join, sampling and splitting)
* ``plans``      the jobs, written as DataFrame-to-DataFrame functions
* ``streaming``  Structured Streaming versions of the incremental jobs
* ``jobs``       table-level entry points taking ``(spark, data_dir)``

``python -m stayscope list`` shows the jobs; ``python -m stayscope run JOB
DATA_DIR OUTPUT`` runs one and writes its result as Parquet.
"""

__version__ = "0.1.0"
