"""Command line: convert CSV deliveries to a source folder and run the reports.

    python -m crashscope.cli convert --out DIR [--us-csv P] [--delivery-csv P]
                                     [--chicago-csv P] [--nyc-csv P]
    python -m crashscope.cli report {us,us-full,us-yearly,chicago,nyc}
                                    (--source DIR | --csv PATH) [--out DIR] [--store DIR]

``report`` prints every section under its name, or writes the report as Parquet partitioned by
section when ``--out`` is given. ``--csv`` reads the raw delivery directly (one read per report).
"""

import argparse
import sys

from crashscope.plans import reports
from crashscope.session import build_session
from crashscope.sources import (
    read_chicago_csv,
    read_nyc_csv,
    read_table,
    read_us_csv,
    with_start,
    write_table,
)

CSV_READERS = {
    "us": read_us_csv, "us-full": read_us_csv, "us-yearly": read_us_csv,
    "chicago": read_chicago_csv, "nyc": read_nyc_csv,
}
SOURCE_TABLES = {
    "us": "us_crashes", "us-full": "us_crashes", "us-yearly": "us_crashes",
    "chicago": "chicago_crashes", "nyc": "nyc_crashes",
}


def build_report(spark, name: str, source=None, csv=None, store_root=None):
    """The report ``name`` over a source folder or a raw CSV delivery."""
    if csv:
        df = CSV_READERS[name](spark, csv)
    else:
        df = read_table(spark, source, SOURCE_TABLES[name])
    if name in ("us", "us-full"):
        return reports.us_report(df, full=name == "us-full")
    if name == "us-yearly":
        return reports.us_yearly_report(with_start(df), store_root)
    if name == "chicago":
        return reports.chicago_report(df)
    return reports.nyc_report(df)


def convert(spark, out: str, us_csv=None, delivery_csv=None, chicago_csv=None, nyc_csv=None):
    """Write each given CSV delivery into the source folder ``out``; returns the tables written."""
    written = []
    for table, path, reader in [
        ("us_crashes", us_csv, read_us_csv),
        ("us_crash_delivery", delivery_csv, read_us_csv),
        ("chicago_crashes", chicago_csv, read_chicago_csv),
        ("nyc_crashes", nyc_csv, read_nyc_csv),
    ]:
        if path:
            write_table(reader(spark, path), out, table)
            written.append(table)
    return written


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="crashscope")
    sub = parser.add_subparsers(dest="command", required=True)
    conv = sub.add_parser("convert", help="write CSV deliveries into a Parquet source folder")
    conv.add_argument("--out", required=True)
    for flag in ["--us-csv", "--delivery-csv", "--chicago-csv", "--nyc-csv"]:
        conv.add_argument(flag)
    rep = sub.add_parser("report", help="run a report")
    rep.add_argument("name", choices=sorted(CSV_READERS))
    where = rep.add_mutually_exclusive_group(required=True)
    where.add_argument("--source")
    where.add_argument("--csv")
    rep.add_argument("--out")
    rep.add_argument("--store", help="year store folder for the per-year report")
    rep.add_argument("--master", default=None)
    conv.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "convert":
        print(", ".join(convert(spark, args.out, args.us_csv, args.delivery_csv,
                                args.chicago_csv, args.nyc_csv)) or "nothing to convert")
        return 0
    report = build_report(spark, args.name, args.source, args.csv, args.store)
    if args.out:
        reports.write_sections(report, args.out)
    else:
        reports.show_sections(report)
    return 0


if __name__ == "__main__":
    sys.exit(main())
