"""Jobs across deliveries checked against plain Python over the same Parquet files."""

import collections
import os

import pyarrow.parquet as pq
import pytest

from crashscope.plans import deliveries
from crashscope.sources.schemas import US_COLUMNS


@pytest.fixture(params=["sf0.001", "odd"])
def source(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def rows(source, table):
    return pq.read_table(os.path.join(source, f"{table}.parquet")).to_pylist()


def test_delivery_changes(spark, source):
    stored, delivered = collections.defaultdict(list), collections.defaultdict(list)
    for table, by_id in (("us_crashes", stored), ("us_crash_delivery", delivered)):
        for row in rows(source, table):
            by_id[row["id"]].append([row[c] for c in US_COLUMNS])
    expected = {}
    for ident, sent in delivered.items():
        old = stored.get(ident)
        if not old:
            expected[ident] = ("new", None)
            continue
        changed = [c for i, c in enumerate(US_COLUMNS) if {row[i] for row in sent} - {row[i] for row in old}]
        expected[ident] = ("unchanged" if all(row in old for row in sent) else "corrected", ",".join(changed))
    found = deliveries.delivery_changes(spark, source).collect()
    assert len(found) == len(expected)
    assert {r.id: (r.change, r.changed_columns) for r in found} == expected


def test_unreadable_times_lists_what_it_sets_aside(spark, source, scratch):
    found = deliveries.unreadable_times(spark, source, root=f"{scratch}/quarantine").collect()
    assert found
    stored = {t: collections.Counter((str(row[ident]), c, row[c]) for row in rows(source, t) for c in parsers)
              for t, (ident, parsers) in deliveries.TIME_COLUMNS.items()}
    assert all(stored[r.table_name][r.record_id, r.column_name, r.value] == r.row_count for r in found)
    for table, (ident, _) in deliveries.TIME_COLUMNS.items():
        kept = spark.read.parquet(f"{scratch}/quarantine/{table}")
        assert {str(r[0]) for r in kept.select(ident).collect()} == {r.record_id for r in found if r.table_name == table}


def test_source_comparison(spark, source):
    days = [r for r in deliveries.crash_master(spark, source).collect() if r.crash_day and 2016 <= r.crash_day.year <= 2023]
    found = {(r.section, r.item): r for r in deliveries.source_comparison(spark, source).collect()}
    for name in deliveries.SOURCES:
        own = [r for r in days if r.source == name]
        hours = collections.Counter(r.crash_hour for r in own if r.crash_hour is not None)
        weekdays = collections.Counter(r.crash_day.strftime("%A") for r in own)
        for section, counts in (("hour", hours), ("weekday", weekdays)):
            shares = {item: r[f"{name}_share"] for (s, item), r in found.items() if s == section}
            assert {i: s for i, s in shares.items() if s} == pytest.approx({str(i): n / counts.total() for i, n in counts.items()})
