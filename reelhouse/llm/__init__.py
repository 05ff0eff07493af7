"""Jobs that clean, deduplicate and pack text for training language models.

Each module holds one operator with a general interface on DataFrames, and a
job of ``(spark, folder)`` that applies it to the standard tables.  Text is
scanned in Arrow batches with numpy; Spark partitions and shuffles the work.
"""
