"""End-to-end jobs.  Each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the input tables as ``<name>.parquet``.  Jobs that write
reports or tables put them under the shared folder named by
``spark.checkpoint.dir`` (see ``lakeprobe.session``).
"""
