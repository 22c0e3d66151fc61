"""Jobs and named queries.

Every named query is a function ``(spark, data_dir) -> DataFrame`` that
reads the review tables below ``data_dir`` and returns a lazy result.  Jobs
that store tables, models or collections write below the work root
(``spark.checkpoint.dir``) unless given explicit paths.
"""
