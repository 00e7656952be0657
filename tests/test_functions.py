"""Boundary cases of the column expressions, on rows built here."""

import datetime

import pytest
from pyspark.sql import functions as F

from crashscope.functions import (
    clock_hour,
    first_route,
    interstate_token,
    mentions_word,
    month_name_of,
    names_route,
    parse_12h_timestamp,
    parse_mdy_date,
    parse_wall_clock,
    temp_band,
    temp_range,
    temp_range_five_degree,
    weekday_name,
    year_text,
    year_text_between,
)

TEMPERATURES = [
    (None, "Above 110 (Too Hot)", "Above 110 (Too Hot)", None),
    (-25.0, "Below Zero F", "Above 110 (Too Hot)", "Below Freezing (<32°F)"),
    (-20.0, "Below Zero F", "-20 to -15", "Below Freezing (<32°F)"),
    (-0.5, "Below Zero F", "-5 to 0", "Below Freezing (<32°F)"),
    (0.0, "0 to 6", "0 to 5", "Below Freezing (<32°F)"),
    (5.5, "0 to 6", "5 to 10", "Below Freezing (<32°F)"),
    (6.0, "6 to 11", "5 to 10", "Below Freezing (<32°F)"),
    (32.0, "31 to 36", "30 to 35", "Below Freezing (<32°F)"),
    (50.0, "46 to 51", "50 to 55", "Cold (32-50°F)"),
    (68.0, "66 to 71", "65 to 70", "Mild (50-68°F)"),
    (86.0, "86 to 91", "85 to 90", "Warm (68-86°F)"),
    (104.0, "101 to 106", "100 to 105", "Hot (86-104°F)"),
    (110.0, "106 to 111", "Above 110 (Too Hot)", "Extreme Heat (>104°F)"),
    (111.0, "Above 110 (Too Hot)", "Above 110 (Too Hot)", "Extreme Heat (>104°F)"),
]


def test_temperature_labels(spark):
    df = spark.createDataFrame([(t[0],) for t in TEMPERATURES], "t double")
    got = df.select("t", temp_range("t"), temp_range_five_degree("t"), temp_band("t")).collect()
    assert [tuple(r) for r in got] == TEMPERATURES


ROUTES = [
    # description, token, route of first proper mention, names exactly I-5
    ("Crash on I-5 north", "I-5", "I-5", True),
    ("Crash on I-55 south", "I-55", "I-55", False),
    ("Crash on I-5", "", "I-5", True),
    ("Closed on I-70. Detour", "I-70.", "I-70", False),
    ("At I-35W near I-5 exit", "I-35W", "I-35", True),
    ("I-5/I-10 split", "I-5/I-10", "I-5", True),
    ("On Interstate 5 east", "Interstate", "I-5", True),
    ("Interstate 80 at I-25 ramp", "I-25", "I-80", False),
    ("On WI-54 east", "I-54", None, False),
    ("on i-5 north", None, None, False),
    ("Police on Interstate-90", "", "I-90", False),
    ("Police on Interstate-90 west", "Interstate-90", "I-90", False),
    (None, None, None, None),
]


def test_routes(spark):
    df = spark.createDataFrame([(r[0],) for r in ROUTES], "d string")
    got = df.select(
        "d", interstate_token("d"), first_route("d"), names_route("d", "I-5")
    ).collect()
    assert [tuple(r) for r in got] == ROUTES


def test_whole_word_mentions(spark):
    rows = [
        ("Alcohol-related crash", "alcohol", True),
        ("Black ice on bridge", "black ice", True),
        ("Black ice on bridge", "ice", True),
        ("Police activity", "ice", False),
        ("Price check", "ice", False),
        ("Rainier Ave", "rain", False),
        ("heavy rains", "rain", False),
        ("RAIN, slick road", "rain", True),
        ("ice_storm", "ice", True),
        (None, "ice", None),
    ]
    df = spark.createDataFrame(rows, "d string, term string, expected boolean")
    for d, term, expected in rows:
        got = df.where(F.col("term") == term).where(
            F.col("d").eqNullSafe(F.lit(d))
        ).select(mentions_word("d", term)).first()[0]
        assert got == expected, (d, term)


def test_wall_clock_parsing_ignores_time_zone(spark):
    values = [
        ("2022-03-13 02:30:00", datetime.datetime(2022, 3, 13, 2, 30)),
        ("2022-03-13 02:30:00.000000000", datetime.datetime(2022, 3, 13, 2, 30)),
        ("2019-02-30 08:15:00", None),
        ("0000-00-00 00:00:00", None),
        ("N/A", None),
        ("", None),
        ("12/07/2018 17:40", None),
        ("2018-12-07", None),
        (" 2018-12-07 10:00:00", None),
        (None, None),
    ]
    df = spark.createDataFrame([(v[0],) for v in values], "s string")
    for zone in ["UTC", "America/Denver"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = df.select(parse_wall_clock("s")).collect()
        assert [r[0] for r in got] == [v[1] for v in values]
        assert df.select(F.hour(parse_wall_clock("s"))).first()[0] == 2
    spark.conf.unset("spark.sql.session.timeZone")


def test_twelve_hour_parsing(spark):
    values = [
        ("01/05/2020 12:05:00 AM", datetime.datetime(2020, 1, 5, 0, 5)),
        ("01/05/2020 12:05:00 PM", datetime.datetime(2020, 1, 5, 12, 5)),
        ("03/13/2022 02:30:00 AM", datetime.datetime(2022, 3, 13, 2, 30)),
        ("06/31/2020 01:00:00 PM", None),
        ("13/45/2019 01:00:00 PM", None),
        ("2019-05-01 10:00", None),
        ("1/5/2020 01:00:00 PM", None),
        ("01/05/2020 00:05:00 AM", None),
        ("junk", None),
        (None, None),
    ]
    df = spark.createDataFrame([(v[0],) for v in values], "s string")
    assert [r[0] for r in df.select(parse_12h_timestamp("s")).collect()] == [v[1] for v in values]


def test_month_day_year_and_clock(spark):
    dates = [
        ("01/03/2020", datetime.date(2020, 1, 3)),
        ("1/5/2020", datetime.date(2020, 1, 5)),
        ("02/30/2020", None),
        ("13/01/2020", None),
        ("2020-06-15", None),
        ("00/00/0000", None),
        (None, None),
    ]
    df = spark.createDataFrame([(v[0],) for v in dates], "s string")
    assert [r[0] for r in df.select(parse_mdy_date("s")).collect()] == [v[1] for v in dates]
    clocks = [("9:35", 9), ("09:35:10", 9), ("0:00", 0), ("23:59", 23), ("25:10", None),
              ("9:5", None), ("9:60", None), (None, None)]
    df = spark.createDataFrame([(v[0],) for v in clocks], "s string")
    assert [r[0] for r in df.select(clock_hour("s")).collect()] == [v[1] for v in clocks]


def test_year_text_ranges(spark):
    # Characters 7-10 compared as strings: "21 9" sorts after "2023", "2019-" prefixes do not parse.
    rows = ["02/30/2019", "1/5/2020", "1/5/2021 9:00:00 AM", "2019-05-01 10:00", "01/01/2016",
            "12/31/2023 11:59:59 PM", None]
    df = spark.createDataFrame([(r,) for r in rows], "s string")
    got = df.select(year_text("s"), year_text_between("s", "2016", "2023")).collect()
    assert [tuple(r) for r in got] == [
        ("2019", True), ("20", False), ("21 9", False), ("5-01", False), ("2016", True),
        ("2023", True), (None, False),
    ]


def test_names(spark):
    df = spark.createDataFrame([(m,) for m in [0, 1, 12, 13, None]], "m int")
    got = [r[0] for r in df.select(month_name_of("m")).collect()]
    assert got == ["Unknown", "January", "December", "Unknown", "Unknown"]
    day = spark.createDataFrame([(datetime.date(2024, 1, 5),)], "d date")
    assert day.select(weekday_name("d")).first()[0] == "Friday"


@pytest.mark.parametrize("zone", ["UTC", "America/Denver"])
def test_weekday_of_wall_clock_is_zone_free(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    df = spark.createDataFrame([("2024-01-05 23:30:00",)], "s string")
    assert df.select(weekday_name(parse_wall_clock("s"))).first()[0] == "Friday"
    spark.conf.unset("spark.sql.session.timeZone")


def test_text_that_ends_in_a_newline_is_not_a_time(spark):
    from pyspark.sql import functions as F

    from crashscope.functions import dates

    row = spark.createDataFrame([("2020-01-02 03:04:05\n", "01/02/2020 03:04:05 AM\n", "3:04\n", "1/2/2020\n")], "a string, b string, c string, d string")
    found = row.select(dates.parse_wall_clock("a"), dates.parse_12h_timestamp("b"), dates.clock_hour("c"), dates.parse_mdy_date("d"))
    assert tuple(found.first()) == (None, None, None, None)
