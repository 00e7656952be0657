"""Command line: converting CSV deliveries and running reports from CSV or from Parquet."""

import collections
import os

from crashscope import cli
from crashscope.plans import reports
from crashscope.sources import read_table


def _bag(df):
    return collections.Counter(map(tuple, df.collect()))


def _to_csv(spark, source, table, out):
    path = os.path.join(out, f"{table}_csv")
    read_table(spark, source, table).write.option("header", "true").csv(path)
    return path


def test_convert_then_report_matches_report_from_csv(spark, scratch, sf0001):
    chicago_csv = _to_csv(spark, sf0001, "chicago_crashes", scratch)
    nyc_csv = _to_csv(spark, sf0001, "nyc_crashes", scratch)
    out = os.path.join(scratch, "source")
    written = cli.convert(spark, out, chicago_csv=chicago_csv, nyc_csv=nyc_csv)
    assert written == ["chicago_crashes", "nyc_crashes"]
    assert read_table(spark, out, "nyc_crashes").count() == read_table(spark, sf0001, "nyc_crashes").count()
    for name, csv in [("chicago", chicago_csv), ("nyc", nyc_csv)]:
        from_csv = cli.build_report(spark, name, csv=csv)
        from_parquet = cli.build_report(spark, name, source=out)
        assert _bag(from_csv) == _bag(from_parquet)


def test_report_command_writes_sections(spark, scratch, sf0001):
    out = os.path.join(scratch, "report")
    assert cli.main(["report", "us", "--source", sf0001, "--out", out]) == 0
    sections = {d.split("=", 1)[1] for d in os.listdir(out) if d.startswith("section=")}
    assert {"shape", "us_by_severity", "us_city_ranking", "us_top_temp_ranges"} <= sections
    written = spark.read.parquet(out)
    expected = reports.report_us(spark, sf0001)
    assert _bag(written.select(*expected.columns)) == _bag(expected)
