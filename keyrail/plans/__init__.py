"""The named jobs.  Each is a function ``(spark, tables_dir, **parameters) -> DataFrame``.

``tables_dir`` is the folder holding the stored tables (``topic_log.parquet``
and friends).  Jobs read whole tables; parameters default to the shelter
topics.
"""
