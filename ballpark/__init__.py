"""ballpark: baseball feed loading and season analytics on Spark.

The library turns archives of baseball CSV feeds (games, linescores and
runner movements) into three typed tables -- ``game``, ``linescore`` and
``runner_play`` -- and answers leaderboard, team, runner and data-quality
questions over them.  Every step is a DataFrame transformation so that Spark
plans, partitions and shuffles the work.

Layout
------
``functions``  column expressions: text parsing and baseball predicates.
``sources``    table and feed readers, archive and CSV readers, sinks.
``operators``  ordered and versioned operators: runs, fold, running score,
               upserts, quality checks and file gates, sketches.
``plans``      the loads and the analytical queries built from operators.
``streaming``  Structured Streaming versions of the loads.
``jobs``       one ``(spark, tables_dir)`` entry point per query.
"""

__all__ = ["schemas"]
