"""Per-year tops on a small table, with the expected rows written out."""

from crashscope.plans import reports, us_yearly
from crashscope.sources.schemas import US_SCHEMA


def _table(spark, scratch, rows):
    """A US table with the given (start_time, description, temperature); all else is null."""
    full = [tuple({"start_time": s, "description": d, "temperature": t}.get(f.name) for f in US_SCHEMA) for s, d, t in rows]
    spark.createDataFrame(full, US_SCHEMA).write.parquet(f"{scratch}/us_crashes.parquet")


def test_ties_nulls_and_limits(spark, scratch):
    y = "2020-05-01 10:00:00"
    _table(spark, scratch, [(y, "On I-70 west", 1.0), (y, "On I-70 east", 4.9), (y, "I-25 at exit", 5.0), (y, "on I-10 now", None),
                            ("junk", "Interstate 5", -20.0), (None, "no route", 110.0)])
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert [tuple(r) for r in us_yearly.counts(spark, scratch).collect()] == [(None, 2), (2020, 4)]
    assert rows(us_yearly.top_interstates(spark, scratch, k=2)) == [(2020, "I-10", 1), (2020, "I-70", 2), (None, "Interstate", 1)]
    assert rows(us_yearly.top_temp_ranges(spark, scratch, k=2)) == [
        (2020, "0 to 5", 2), (2020, "5 to 10", 1), (None, "-20 to -15", 1), (None, "Above 110 (Too Hot)", 1)]


def test_long_sections_are_printed_whole(spark, capsys):
    report = spark.range(70).selectExpr("'ids' section", "concat('item-', id) item")
    reports.show_sections(report)
    printed = capsys.readouterr().out
    assert all(f"item-{i} " in printed or f"item-{i}|" in printed for i in range(70))
