"""Named queries over the crash logs and the reports that bundle them.

Each public query takes ``(spark, source_dir)`` -- a folder holding the crash tables as
``<table>.parquet`` -- and returns a lazy DataFrame. Where a report shares a query's result, the
query is split into a counting step and a finishing step, and the report feeds the finishing step
from a single grouping-sets aggregate instead of scanning once per section.
"""
