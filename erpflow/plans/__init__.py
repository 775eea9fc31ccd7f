"""Jobs: each reads raw extracts from a source folder and returns a result.

A job takes ``(spark, source_dir)`` and returns a lazy ``DataFrame``; jobs
that store tables write them under the shared folder named by
``spark.checkpoint.dir`` and return the stored result.
"""
