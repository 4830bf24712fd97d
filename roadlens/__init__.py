"""roadlens: Spark jobs for road-traffic alerts and jams collected from a live-map feed.

Subpackages: ``functions`` (column expressions), ``sources`` (readers),
``operators`` (DataFrame transformations), ``sinks`` (writers), ``plans``
(the jobs, each taking a SparkSession and a folder of tables) and
``streaming`` (Structured Streaming forms of landing, counting and state).
"""
