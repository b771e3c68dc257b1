"""Jobs: read the named tables of a data folder, run operators, and keep stores.

Every job takes ``(spark, data_dir)`` plus keyword parameters and returns a
DataFrame, so it can be scheduled, tested or composed like any other query.
"""
