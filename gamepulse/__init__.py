"""gamepulse: Spark-native analytics for online game catalogs.

The package turns landed API responses into a game catalog and a snapshot
history, profiles data quality, computes growth, volatility and trend metrics,
mines keywords that go with larger audiences, tracks artwork changes and their
effect on player counts, ranks visual styles, and trains success classifiers.

Layout:

* ``sources``   -- reading stored tables, landed responses, CSV and artwork files;
                   versioned table writes.
* ``functions`` -- column expressions shared by the operators (time, text, hashing).
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- whole jobs and the ``(spark, data_dir)`` entry points.
* ``streaming`` -- Structured Streaming forms of ingest, change detection and
                   the learning cycle.
"""

DEFAULT_AS_OF = "2025-05-01 00:00:00"
