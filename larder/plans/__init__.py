"""Jobs of the warehouse: staging loads, decoders, dimensions, facts, marts and reports.

Every job is a function from DataFrames to a DataFrame; the ``*_job``
functions named in the README take ``(spark, data_dir)`` and read the raw
export tables from ``data_dir``.
"""
