"""Named jobs over a folder of delivered tables.

Every job is a function ``job(spark, tables_dir) -> DataFrame``: it reads the
tables it needs from ``tables_dir`` and returns a lazy DataFrame with a
fixed set of columns. Nothing runs until the caller writes or collects it.
"""
