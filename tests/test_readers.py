"""CSV readers: fields bound by position, unit and spaced headers renamed, bad values NULL."""

import collections
import os

from crashscope.sources import (
    CHICAGO_SCHEMA,
    NYC_SCHEMA,
    US_SCHEMA,
    plain_names,
    read_chicago_csv,
    read_nyc_csv,
    read_table,
    read_us_csv,
)
from crashscope.sources.readers import plain_name, read_csv_inferred

US_HEADER = (
    "ID,Source,Severity,Start_Time,End_Time,Start_Lat,Start_Lng,End_Lat,End_Lng,Distance(mi),"
    "Description,Street,City,County,State,Zipcode,Country,Timezone,Airport_Code,Weather_Timestamp,"
    "Temperature(F),Wind_Chill(F),Humidity(%),Pressure(in),Visibility(mi),Wind_Direction,"
    "Wind_Speed(mph),Precipitation(in),Weather_Condition,Amenity,Bump,Crossing,Give_Way,Junction,"
    "No_Exit,Railway,Roundabout,Station,Stop,Traffic_Calming,Traffic_Signal,Turning_Loop,"
    "Sunrise_Sunset,Civil_Twilight,Nautical_Twilight,Astronomical_Twilight"
)


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_us_csv_binds_by_position_and_nulls_bad_values(spark, scratch):
    # Made-up crash rows for the test.
    good = (
        'A-1,Source1,2,2016-02-08 05:46:00,2016-02-08 11:00:00,39.8,-84.0,,,0.01,'
        '"Right lane blocked, on I-70 East",I-70 E,Dayton,Montgomery,OH,45424,US,US/Eastern,KDAY,'
        "2016-02-08 05:58:00,36.9,,91.0,29.68,10.0,Calm,,0.02,Light Rain,"
        "False,False,False,False,False,False,False,False,False,False,False,False,False,"
        "Night,Night,Night,Night"
    )
    bad = good.replace("A-1,Source1,2,", "A-2,Source1,high,").replace(",36.9,", ",warm,")
    path = _write(os.path.join(scratch, "us.csv"), "\n".join([US_HEADER, good, bad]) + "\n")
    df = read_us_csv(spark, path)
    assert df.schema == US_SCHEMA
    rows = {r["id"]: r for r in df.collect()}
    assert rows["A-1"]["temperature"] == 36.9
    assert rows["A-1"]["description"] == "Right lane blocked, on I-70 East"
    assert rows["A-1"]["wind_direction"] == "Calm"
    assert rows["A-1"]["amenity"] is False
    assert rows["A-2"]["severity"] is None and rows["A-2"]["temperature"] is None
    assert rows["A-2"]["humidity_percent"] == 91.0


def test_plain_names_rename_unit_headers(spark, scratch):
    assert plain_name("Temperature(F)") == "temperature"
    assert plain_name("Humidity(%)") == "humidity_percent"
    assert plain_name("CRASH DATE") == "crash_date"
    assert plain_name("NUMBER OF PERSONS INJURED") == "number_of_persons_injured"
    path = _write(os.path.join(scratch, "h.csv"), "ID,Temperature(F),Wind_Speed(mph)\nA-1,50,3\n")
    df = read_csv_inferred(spark, path)
    assert df.columns == ["id", "temperature", "wind_speed"]
    assert plain_names(df).columns == df.columns


def test_chicago_quoted_commas_stay_whole(spark, scratch):
    header = ",".join(f.name.upper() for f in CHICAGO_SCHEMA.fields)
    values = [""] * len(CHICAGO_SCHEMA.fields)
    names = [f.name for f in CHICAGO_SCHEMA.fields]
    values[names.index("crash_record_id")] = "ab" * 64
    values[names.index("crash_date")] = "01/05/2020 03:00:00 PM"
    values[names.index("road_defect")] = '"POTHOLES, RUTS"'
    values[names.index("damage")] = '"OVER $1,500"'
    values[names.index("crash_hour")] = "15"
    values[names.index("posted_speed_limit")] = "thirty"
    path = _write(os.path.join(scratch, "chicago.csv"), header + "\n" + ",".join(values) + "\n")
    row = read_chicago_csv(spark, path).first()
    assert row["road_defect"] == "POTHOLES, RUTS"
    assert row["damage"] == "OVER $1,500"
    assert row["crash_hour"] == 15
    assert row["posted_speed_limit"] is None
    assert row["location"] is None


def test_nyc_spaced_headers_become_names(spark, scratch):
    header = ",".join(f.name.upper().replace("_", " ") for f in NYC_SCHEMA.fields)
    values = [""] * len(NYC_SCHEMA.fields)
    names = [f.name for f in NYC_SCHEMA.fields]
    values[0], values[1], values[2] = "01/05/2020", "9:35", "BROOKLYN"
    values[names.index("collision_id")] = "4263487"
    path = _write(os.path.join(scratch, "nyc.csv"), header + "\n" + ",".join(values) + "\n")
    df = read_nyc_csv(spark, path)
    assert df.columns[:3] == ["crash_date", "crash_time", "borough"]
    row = df.first()
    assert (row["crash_date"], row["collision_id"]) == ("01/05/2020", 4263487)


def test_csv_round_trip_of_the_us_table(spark, scratch, sf0001):
    table = read_table(spark, sf0001, "us_crashes")
    out = os.path.join(scratch, "us_csv")
    # Keep leading and trailing blanks in text (the writer trims them by default), and mark NULL
    # explicitly so that empty strings survive: by default CSV reads an empty field as NULL.
    table.write.options(
        header="true", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
        nullValue="\\N",
    ).csv(out)
    back = read_us_csv(spark, out, nullValue="\\N")
    assert back.schema == table.schema
    assert collections.Counter(map(tuple, back.collect())) == collections.Counter(
        map(tuple, table.collect())
    )


def test_registered_views_answer_sql(spark, sf0001):
    from crashscope.plans import us
    from crashscope.sources import register_tables

    assert register_tables(spark, sf0001) == [
        "us_crashes", "us_crash_delivery", "chicago_crashes", "nyc_crashes"
    ]
    by_sql = spark.sql("SELECT year, count(*) AS crash_count FROM us_crashes GROUP BY year")
    assert sorted(map(tuple, by_sql.collect()), key=str) == sorted(
        map(tuple, us.year_ranking(spark, sf0001).collect()), key=str
    )
