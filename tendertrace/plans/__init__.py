"""Job definitions. Each job takes ``(spark, source)`` and returns its result as a DataFrame.

``source`` is a directory of Parquet input tables, or an `Inputs` configured by the caller.
Jobs that write output take a ``target`` directory, which defaults to a new path under
``spark.checkpoint.dir``. Audit jobs read the warehouse directly unless ``graph_at`` points
to the directory of a previously loaded graph.
"""
