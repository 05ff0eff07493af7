"""Named jobs over an archive root folder.

Each job takes ``(spark, root)`` where ``root`` holds the archive tables as
``<name>.parquet``, and returns a DataFrame.  The jobs compose the operators
of :mod:`reelhouse.operators` with the parameters of one business question.
"""
