"""Declared schemas of the three crash logs.

Each source file is CSV with a header row. The fields are bound by position, so the header text (for
example ``Temperature(F)`` or ``CRASH DATE``) never decides a column's name: the names below do. All
fields are nullable; the logs carry no keys or constraints.
"""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

S, I, L, D, B = StringType(), IntegerType(), LongType(), DoubleType(), BooleanType()


def _struct(fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# US-wide export: 46 fields in file order. Dates and times stay text; typed values are derived.
US_FIELDS = [
    ("id", S), ("source", S), ("severity", I), ("start_time", S), ("end_time", S),
    ("start_lat", D), ("start_lng", D), ("end_lat", D), ("end_lng", D), ("distance_mi", D),
    ("description", S), ("street", S), ("city", S), ("county", S), ("state", S),
    ("zipcode", S), ("country", S), ("timezone", S), ("airport_code", S), ("weather_timestamp", S),
    ("temperature", D), ("wind_chill", D), ("humidity_percent", D), ("pressure_in", D),
    ("visibility_mi", D), ("wind_direction", S), ("wind_speed", D), ("precipitation", D),
    ("weather_condition", S),
    ("amenity", B), ("bump", B), ("crossing", B), ("give_way", B), ("junction", B),
    ("no_exit", B), ("railway", B), ("roundabout", B), ("station", B), ("stop", B),
    ("traffic_calming", B), ("traffic_signal", B), ("turning_loop", B),
    ("sunrise_sunset", S), ("civil_twilight", S), ("nautical_twilight", S),
    ("astronomical_twilight", S),
]
US_SCHEMA = _struct(US_FIELDS)

# Header names in the US file that carry a unit, and the plain names used everywhere else.
US_UNIT_HEADERS = {
    "Distance(mi)": "distance_mi",
    "Temperature(F)": "temperature",
    "Wind_Chill(F)": "wind_chill",
    "Humidity(%)": "humidity_percent",
    "Pressure(in)": "pressure_in",
    "Visibility(mi)": "visibility_mi",
    "Wind_Speed(mph)": "wind_speed",
    "Precipitation(in)": "precipitation",
}

# Chicago police crash log: 48 fields in file order.
CHICAGO_FIELDS = [
    ("crash_record_id", S), ("crash_date_est_i", S), ("crash_date", S), ("posted_speed_limit", I),
    ("traffic_control_device", S), ("device_condition", S), ("weather_condition", S),
    ("lighting_condition", S), ("first_crash_type", S), ("trafficway_type", S), ("lane_cnt", I),
    ("alignment", S), ("roadway_surface_cond", S), ("road_defect", S), ("report_type", S),
    ("crash_type", S), ("intersection_related_i", S), ("not_right_of_way_i", S),
    ("hit_and_run_i", S), ("damage", S), ("date_police_notified", S),
    ("prim_contributory_cause", S), ("sec_contributory_cause", S), ("street_no", I),
    ("street_direction", S), ("street_name", S), ("beat_of_occurrence", S),
    ("photos_taken_i", S), ("statements_taken_i", S), ("dooring_i", S), ("work_zone_i", S),
    ("work_zone_type", S), ("workers_present_i", S), ("num_units", I), ("most_severe_injury", S),
    ("injuries_total", I), ("injuries_fatal", I), ("injuries_incapacitating", I),
    ("injuries_non_incapacitating", I), ("injuries_reported_not_evident", I),
    ("injuries_no_indication", I), ("injuries_unknown", I), ("crash_hour", I),
    ("crash_day_of_week", I), ("crash_month", I), ("latitude", D), ("longitude", D),
    ("location", S),
]
CHICAGO_SCHEMA = _struct(CHICAGO_FIELDS)

# New York City collisions: 29 fields in file order. The file's headers contain spaces.
NYC_FIELDS = [
    ("crash_date", S), ("crash_time", S), ("borough", S), ("zip_code", S), ("latitude", D),
    ("longitude", D), ("location", S), ("on_street_name", S), ("cross_street_name", S),
    ("off_street_name", S), ("number_of_persons_injured", D), ("number_of_persons_killed", D),
    ("number_of_pedestrians_injured", I), ("number_of_pedestrians_killed", I),
    ("number_of_cyclist_injured", I), ("number_of_cyclist_killed", I),
    ("number_of_motorist_injured", I), ("number_of_motorist_killed", I),
    ("contributing_factor_vehicle_1", S), ("contributing_factor_vehicle_2", S),
    ("contributing_factor_vehicle_3", S), ("contributing_factor_vehicle_4", S),
    ("contributing_factor_vehicle_5", S), ("collision_id", L),
    ("vehicle_type_code_1", S), ("vehicle_type_code_2", S), ("vehicle_type_code_3", S),
    ("vehicle_type_code_4", S), ("vehicle_type_code_5", S),
]
NYC_SCHEMA = _struct(NYC_FIELDS)

US_COLUMNS = [name for name, _ in US_FIELDS]
CHICAGO_COLUMNS = [name for name, _ in CHICAGO_FIELDS]
NYC_COLUMNS = [name for name, _ in NYC_FIELDS]
