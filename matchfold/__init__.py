"""matchfold: a Spark-native warehouse and forecasting toolkit for football tournament feeds.

Raw feeds (team entrants, match results, player snapshots, squad statistics, labelled
team features, raw CSV files) are reconciled into a star schema, used to train one
boosted-tree classifier per tournament stage, and summarised by ranking reports.

Layout:

* ``functions``  -- column expressions (strict dates, lenient numbers, CSV fields, rounding)
* ``operators``  -- DataFrame operators (name canonicalization, surrogate keys, checks, latest rows)
* ``sources``    -- reading feeds, CSV landing files, table sinks, JDBC export
* ``plans``      -- warehouse builds, quality reports, models and reports composed from operators
* ``streaming``  -- Structured Streaming versions of the snapshot and landing-file jobs
"""

__version__ = "0.1.0"
