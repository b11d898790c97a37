"""quaystone: retail, promotion, page-traffic and logistics warehouse jobs on Spark.

Jobs are plain functions from DataFrames to a DataFrame, built only from
Spark's DataFrame API so that Catalyst plans them and the work runs on the
executors.  ``quaystone.plans`` holds the jobs by domain, ``quaystone.operators``
the shared relational building blocks, ``quaystone.functions`` column
expressions, ``quaystone.sources`` readers and writers, and
``quaystone.streaming`` the incremental (Structured Streaming) loads.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
