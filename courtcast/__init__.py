"""courtcast: panel feature engineering and forecasting on Spark.

Basketball box scores are the first use: raw player-game logs, schedules,
season ratings and daily salary slates go in; clean fact tables, history
features, team analytics and boosted-tree projections come out.

Everything is expressed as DataFrame -> DataFrame functions so that jobs
compose with ``DataFrame.transform`` and Catalyst plans the whole pipeline.

Layout:

* ``sources``   -- declared schemas and readers for Parquet and CSV inputs.
* ``functions`` -- column expressions: name normalisation, fantasy score, dates.
* ``operators`` -- reusable relational steps: cleaning, matchups, history windows.
* ``plans``     -- multi-step pipelines: facts, features, model training.
* ``streaming`` -- Structured Streaming ingestion with upserts.
* ``jobs``      -- one function per named query, taking (spark, tables_dir).
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
