"""Places and running totals against plain lists."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from crashscope.operators import numbered, running


@pytest.mark.parametrize("block", [3, 1 << 16])
def test_running_totals_of_a_large_group(spark, block):
    rows = spark.range(500).select(F.when(F.col("id") < 400, 0).otherwise(F.col("id") % 5).alias("g"), (F.col("id") * 37 % 500).alias("v"))
    found = running(numbered(rows.repartition(7), "g", ["v"]), "g", {"upto": F.col("v")}, block).collect()
    groups = defaultdict(list)
    for row in sorted(rows.collect()):
        groups[row.g].append(row.v)
    assert {(r.g, r.v, r.place, r.size, r.upto) for r in found} == {
        (g, v, i, len(vs), sum(vs[: i + 1])) for g, vs in groups.items() for i, v in enumerate(vs)}
