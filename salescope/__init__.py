"""salescope: preparation, validation and analysis of retail sales data on Apache Spark.

The package is layered:

* ``salescope.functions``  -- Column expressions: code labels, calendar columns, exact
  half-up rounding, typing of extract text, p-values.
* ``salescope.sources``    -- readers and writers: the star tables, delivered extract
  files, comma-separated exports, JSON export, JDBC and versioned snapshots.
* ``salescope.operators``  -- generic DataFrame operators (profiling, validation,
  distributions, statistics, ordering) that know nothing about sales.
* ``salescope.plans``      -- the sales questions and jobs, binding operators to the
  star schema; every public query takes ``(spark, folder)``.
* ``salescope.streaming``  -- Structured Streaming versions of ingestion and of the
  monthly sales figures.

Every operator returns a lazy DataFrame; only jobs that write or gate run Spark actions.
"""

__version__ = "0.1.0"
