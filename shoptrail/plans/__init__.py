"""Runnable jobs: bind input tables, parameters and sinks to the operators.

Every job here takes ``(spark, folder)``, where ``folder`` holds the input
tables as ``<name>.parquet``, and returns a lazy DataFrame. Jobs that write
(catalog, JDBC, state tables, streams) put their output in a fresh folder
under the session's ``spark.checkpoint.dir`` and return what they read back.
"""
