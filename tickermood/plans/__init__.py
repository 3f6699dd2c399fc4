"""Jobs: operators chained over the landed tables, taking ``(spark, tables_dir)``.

Jobs that the data team runs on a schedule write their tables (Parquet,
overwrite) under an output folder, by default a fresh folder under the shared
``spark.checkpoint.dir``, and return what they wrote, read back.
"""
