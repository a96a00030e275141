"""Jobs: each reads the tables under a base folder and runs one report.

Every job takes ``(spark, base)`` where ``base`` holds ``tally_feed.parquet``
and the request batches, and returns a DataFrame.  Jobs that must leave
tables behind write them under :func:`snaptally.plans.output.output_root`.
"""
