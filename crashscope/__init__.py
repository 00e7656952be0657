"""crashscope: road-crash analytics on Spark.

The package loads the US-wide, Chicago and New York City crash logs into typed DataFrames, keeps the
US export in a year-partitioned Parquet store, and answers questions about when, where and under what
conditions crashes happen. Every query is a lazy DataFrame built from native Spark expressions, so
Catalyst prunes columns, pushes filters into the scan and plans partial aggregation before each shuffle.

Layout:

* ``crashscope.sources``   -- schemas, CSV and Parquet readers, the year store.
* ``crashscope.functions`` -- column expressions: date parsing, routes, temperature bins, predicates.
* ``crashscope.operators`` -- count, rank, top-k, grid filling, profiling and sampling transforms.
* ``crashscope.plans``     -- the named queries and the four reports.
* ``crashscope.streaming`` -- running counts over crash files that arrive as a stream.
"""

__version__ = "0.1.0"
