"""Whole jobs over the planning tables.  Each job takes ``(spark, data_dir)``
and returns a DataFrame; the DataFrame-level operators beside them take
tables as arguments so they compose."""
