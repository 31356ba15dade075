"""Jobs: operators bound to a folder of stored tables.

Every job takes ``(spark, base_dir)`` plus optional parameters, reads the
tables it needs from ``base_dir`` with their declared schemas and returns
the operator's DataFrame without running it.
"""
