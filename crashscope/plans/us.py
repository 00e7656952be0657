"""US-wide crash rankings over all years.

The queries answer where and when crashes happen: by severity, hour, weekday, city, state and year,
by fixed temperature ranges and weather, in Colorado, and on interstates. Route filters match text
as written (``I-5`` also matches ``I-55``); the ``*_exact`` and ``*_normalized`` variants read
properly written route numbers instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashscope.functions.binning import temp_range
from crashscope.functions.dates import parse_wall_clock, weekday_name
from crashscope.functions.predicates import mentions_word, snowy, snowy_or_blizzard
from crashscope.functions.routes import (
    first_route,
    interstate_token,
    mentioned_routes,
    on_interstate,
)
from crashscope.operators.counting import COUNT, count_by, rank_by_count, top_counts
from crashscope.operators.lineage import materialize
from crashscope.sources.readers import read_table

# Weather filters of the state rankings: (name, predicate on weather_condition).
WEATHER_FILTERS = [
    ("heavy_rain", lambda w: w == "Heavy Rain"),
    ("snow", snowy),
    ("mostly_cloudy", lambda w: w == "Mostly Cloudy"),
    ("fair", lambda w: w == "Fair"),
]
# Interstates whose states are ranked, and the northern ones ranked in snow or blizzard.
ROUTES = ["I-95", "I-10", "I-5", "I-75", "I-80"]
SNOW_ROUTES = ["I-90", "I-94", "I-80", "I-35", "I-70"]
# Hazard words looked for in descriptions.
HAZARD_TERMS = ["substance", "alcohol", "black ice", "ice", "rain"]
# Wind directions, as written, that count as westerly and as easterly.
WIND_SIDES = [
    ("westerly", ["W", "WNW", "WSW", "West"]),
    ("easterly", ["E", "ENE", "ESE", "East"]),
]


# Road features recorded near each crash (boolean columns of the US export).
ROAD_FEATURES = [
    "amenity", "bump", "crossing", "give_way", "junction", "no_exit", "railway", "roundabout",
    "station", "stop", "traffic_calming", "traffic_signal", "turning_loop",
]


def us_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "us_crashes")


def start_hour() -> F.Column:
    return F.hour(parse_wall_clock("start_time"))


def start_weekday() -> F.Column:
    return weekday_name(parse_wall_clock("start_time"))


def start_year() -> F.Column:
    return F.year(parse_wall_clock("start_time"))


def labels_where(pairs) -> F.Column:
    """Array of the labels whose condition holds (used to count one row under several filters)."""
    arr = F.array(*[F.when(cond, F.lit(label)) for label, cond in pairs])
    return F.filter(arr, lambda x: x.isNotNull())


# ---- finishing steps, shared with the reports --------------------------------------------------


def finish_top_states_per_severity(counts: DataFrame, per=(), k: int = 5) -> DataFrame:
    return top_counts(counts, k, ["state"], per=[*per, "severity"])


def finish_ranking(counts: DataFrame, key: str, per=()) -> DataFrame:
    return rank_by_count(counts, per=per).select(*per, key, COUNT, "rank")


def finish_city_ranking(counts: DataFrame, per=()) -> DataFrame:
    return finish_ranking(counts.where(F.col("city").isNotNull()), "city", per)


def finish_top(counts: DataFrame, key: str, k: int, per=(), drop_null: bool = False) -> DataFrame:
    if drop_null:
        counts = counts.where(F.col(key).isNotNull())
    return top_counts(counts, k, [key], per=per)


# ---- queries -------------------------------------------------------------------------------------


def top_states_per_severity(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Top ``k`` states by crash count within each severity level (NULL severity is a level)."""
    counts = count_by(us_table(spark, source_dir), "severity", "state")
    return finish_top_states_per_severity(counts, k=k)


def by_severity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash count per severity level; counts add up to the row count."""
    return count_by(us_table(spark, source_dir), "severity")


def by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash count per wall-clock start hour, with NULL for unparseable start times."""
    us = us_table(spark, source_dir).select(start_hour().alias("hour"))
    return count_by(us, "hour").orderBy(F.desc(COUNT), "hour")


def by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash count per weekday name of the start time, with NULL for unparseable start times."""
    us = us_table(spark, source_dir).select(start_weekday().alias("day_of_week"))
    return count_by(us, "day_of_week").orderBy(F.desc(COUNT), "day_of_week")


def city_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every non-null city (same name in several states is one city) with a shared-ties rank."""
    return finish_city_ranking(count_by(us_table(spark, source_dir), "city"))


def state_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every state with its crash count and a shared-ties rank."""
    return finish_ranking(count_by(us_table(spark, source_dir), "state"), "state")


def year_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash count per start year, busiest first; unparseable starts form the NULL year."""
    us = us_table(spark, source_dir).select(start_year().alias("year"))
    return count_by(us, "year").orderBy(F.desc(COUNT), F.asc_nulls_first("year"))


def top_temp_ranges(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` fixed temperature ranges with the most crashes (NULL temperature is 'too hot')."""
    us = us_table(spark, source_dir).select(temp_range("temperature").alias("temp_range"))
    return finish_top(count_by(us, "temp_range"), "temp_range", k)


def top_weather(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` weather conditions, as written, with the most crashes."""
    counts = count_by(us_table(spark, source_dir), "weather_condition",
                      drop_nulls=["weather_condition"])
    return finish_top(counts, "weather_condition", k)


def top_states(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` states with the most crashes."""
    return finish_top(count_by(us_table(spark, source_dir), "state"), "state", k)


def weather_filter_counts(us: DataFrame, filters=WEATHER_FILTERS, keys=("state",)) -> DataFrame:
    """Counts per (weather_filter, *keys); one scan, a row counted once under each filter it passes."""
    w = F.col("weather_condition")
    tagged = us.select(
        *keys, F.explode(labels_where([(n, p(w)) for n, p in filters])).alias("weather_filter")
    )
    return count_by(tagged, "weather_filter", *keys)


def top_states_by_weather(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """For heavy rain, snow, mostly cloudy and fair weather, the ``k`` states with the most crashes."""
    counts = weather_filter_counts(us_table(spark, source_dir))
    return top_counts(counts, k, ["state"], per=["weather_filter"])


def _colorado(spark, source_dir):
    return us_table(spark, source_dir).where(F.col("state") == "CO")


def co_weather(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` weather conditions with the most crashes in Colorado."""
    counts = count_by(_colorado(spark, source_dir), "weather_condition",
                      drop_nulls=["weather_condition"])
    return finish_top(counts, "weather_condition", k)


def co_wind(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` wind directions, as written (``CALM`` is not ``Calm``), most common in Colorado."""
    counts = count_by(_colorado(spark, source_dir), "wind_direction",
                      drop_nulls=["wind_direction"])
    return finish_top(counts, "wind_direction", k)


def co_i70_weather(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` weather conditions with the most Colorado crashes whose description has ``I-70``."""
    co = _colorado(spark, source_dir).where(F.col("description").contains("I-70"))
    counts = count_by(co, "weather_condition", drop_nulls=["weather_condition"])
    return finish_top(counts, "weather_condition", k)


def interstate_counts(us: DataFrame, *keys) -> DataFrame:
    rows = us.where(on_interstate("description")).select(
        *keys, interstate_token("description").alias("interstate")
    )
    return count_by(rows, *keys, "interstate")


def top_interstates(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` interstate tokens, as written in descriptions, with the most crashes."""
    return finish_top(interstate_counts(us_table(spark, source_dir)), "interstate", k)


def top_interstates_snow(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` interstate tokens with the most crashes in snow or blizzard weather."""
    us = us_table(spark, source_dir).where(snowy_or_blizzard("weather_condition"))
    return finish_top(interstate_counts(us), "interstate", k)


def route_counts(us: DataFrame, routes, *keys) -> DataFrame:
    """Counts per (route, *keys) where the description contains the route text; one scan."""
    d = F.col("description")
    tagged = us.select(*keys, F.explode(labels_where([(r, d.contains(r)) for r in routes])).alias("route"))
    return count_by(tagged, "route", *keys)


def top_states_on_route(spark: SparkSession, source_dir: str, routes=ROUTES, k: int = 5):
    """For each route, the ``k`` states with the most crashes whose description contains it."""
    counts = route_counts(us_table(spark, source_dir), routes, "state")
    return top_counts(counts, k, ["state"], per=["route"])


def top_states_on_route_snow(spark: SparkSession, source_dir: str, routes=SNOW_ROUTES, k: int = 5):
    """For each northern route, the ``k`` states with the most snowy or blizzard crashes on it."""
    us = us_table(spark, source_dir).where(snowy_or_blizzard("weather_condition"))
    counts = route_counts(us, routes, "state")
    return top_counts(counts, k, ["state"], per=["route"])


def top_interstates_normalized(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` routes with the most crashes, each crash counted under its first proper mention."""
    us = us_table(spark, source_dir).select(first_route("description").alias("route"))
    return finish_top(count_by(us, "route", drop_nulls=["route"]), "route", k)


def top_states_on_route_exact(spark: SparkSession, source_dir: str, routes=ROUTES, k: int = 5):
    """For each route, the ``k`` states with the most crashes naming exactly that route number."""
    wanted = [r[2:] for r in routes]
    numbers = F.array_distinct(mentioned_routes("description"))
    hits = F.filter(numbers, lambda n: n.isin(wanted))
    tagged = us_table(spark, source_dir).select(
        "state", F.explode(hits).alias("number")
    ).select(F.concat(F.lit("I-"), "number").alias("route"), "state")
    return top_counts(count_by(tagged, "route", "state"), k, ["state"], per=["route"])


def states_by_hazard_mention(spark: SparkSession, source_dir: str, terms=HAZARD_TERMS):
    """For each hazard word, every state with crashes whose description mentions it, ranked."""
    tagged = us_table(spark, source_dir).select(
        "state",
        F.explode(labels_where([(t, mentions_word("description", t)) for t in terms])).alias("term"),
    )
    return finish_ranking(count_by(tagged, "term", "state"), "state", per=["term"]).select(
        "term", "state", COUNT, "rank"
    )


def states_by_wind_side(spark: SparkSession, source_dir: str, sides=WIND_SIDES) -> DataFrame:
    """Every state ranked by crashes under westerly and under easterly winds."""
    wd = F.col("wind_direction")
    side = F.lit(None).cast("string")
    for name, values in reversed(sides):
        side = F.when(wd.isin(values), F.lit(name)).otherwise(side)
    tagged = us_table(spark, source_dir).select("state", side.alias("side")).where(
        F.col("side").isNotNull()
    )
    return finish_ranking(count_by(tagged, "side", "state"), "state", per=["side"]).select(
        "side", "state", COUNT, "rank"
    )


def street_hotspots(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` (state, street) pairs, as written, with the most crashes."""
    counts = count_by(us_table(spark, source_dir), "state", "street", drop_nulls=["street"])
    return top_counts(counts, k, ["state", "street"])


def _day_breakdowns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts per day, per (day, state) and per (day, California weather), from one scan.

    One row per day and state or condition whatever the table size; materialized because the
    totals and the breakdowns are both read from it.
    """
    us = us_table(spark, source_dir).select(
        F.to_date(parse_wall_clock("start_time")).alias("day"),
        "state",
        F.when((F.col("state") == "CA"), F.col("weather_condition")).alias("ca_weather"),
    ).where(F.col("day").isNotNull())
    return materialize(
        us.groupingSets([["day"], ["day", "state"], ["day", "ca_weather"]], "day", "state",
                        "ca_weather").agg(F.count(F.lit(1)).alias(COUNT), F.grouping_id().alias("_g"))
    )


def _peak_rows(agg: DataFrame, peaks: DataFrame) -> DataFrame:
    # grouping_id bits follow (day, state, ca_weather); a set bit means "not grouped".
    states = agg.where(F.col("_g") == 1).select(
        F.lit("states").alias("section"), "day", F.col("state").alias("item"), COUNT
    )
    weather = agg.where((F.col("_g") == 2) & F.col("ca_weather").isNotNull()).select(
        F.lit("ca_weather").alias("section"), "day", F.col("ca_weather").alias("item"), COUNT
    )
    rows = states.unionByName(weather)
    return rows.join(F.broadcast(peaks), rows["day"] == peaks["_peak"], "left_semi")


def peak_day_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar day with the most crashes, broken down by state and by California's weather.

    The peak (one row, earliest day on ties) selects its breakdown rows with a broadcast semi-join.
    """
    agg = _day_breakdowns(spark, source_dir)
    totals = agg.where(F.col("_g") == 3).select("day", COUNT)
    peak = totals.orderBy(F.desc(COUNT), "day").limit(1).select(F.col("day").alias("_peak"))
    return _peak_rows(agg, peak)


def yearly_peak_day_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """The busiest day of every year, broken down by state and by California's weather.

    Peaks are one row per year (earliest day on ties), chosen by a per-year row number over the
    daily totals and joined back as a broadcast semi-join.
    """
    agg = _day_breakdowns(spark, source_dir)
    totals = agg.where(F.col("_g") == 3).select("day", F.year("day").alias("year"), COUNT)
    peaks = top_counts(totals, 1, ["day"], per=["year"], order=[F.desc(COUNT), F.asc("day")])
    rows = _peak_rows(agg, peaks.select(F.col("day").alias("_peak")))
    return rows.select(F.year("day").alias("year"), "section", "day", "item", COUNT)


def road_feature_counts(spark: SparkSession, source_dir: str, features=ROAD_FEATURES):
    """For each road feature, the crashes that happened near one and their share of all crashes.

    One aggregate of conditional counts over the boolean columns (a single scan of narrow
    columns), unpivoted to one row per feature; NULL flags count as absent. The share is NULL for
    an empty table.
    """
    us = us_table(spark, source_dir)
    totals = us.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.when(F.col(f), F.lit(1))).alias(f) for f in features],
    )
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias(COUNT)) for f in features])
    return totals.select(F.inline(pairs), "_rows").select(
        "feature", COUNT, F.try_divide(F.col(COUNT), F.col("_rows")).alias("share")
    )


# ---- single-filter state rankings --------------------------------------------------------------


def top_states_where(spark: SparkSession, source_dir: str, condition, k: int) -> DataFrame:
    """The ``k`` states with the most crashes among rows meeting ``condition``."""
    rows = us_table(spark, source_dir).where(condition)
    return finish_top(count_by(rows, "state"), "state", k)


def _weather(w):
    return F.col("weather_condition") == w


def _on(route):
    return F.col("description").contains(route)


def _snowy_on(route):
    return snowy_or_blizzard("weather_condition") & F.col("description").contains(route)


def states_heavy_rain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten states with the most crashes in weather exactly 'Heavy Rain'."""
    return top_states_where(spark, source_dir, _weather("Heavy Rain"), 10)


def states_snow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten states with the most crashes in weather containing 'Snow'."""
    return top_states_where(spark, source_dir, snowy("weather_condition"), 10)


def states_mostly_cloudy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten states with the most crashes in weather exactly 'Mostly Cloudy'."""
    return top_states_where(spark, source_dir, _weather("Mostly Cloudy"), 10)


def states_fair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten states with the most crashes in weather exactly 'Fair'."""
    return top_states_where(spark, source_dir, _weather("Fair"), 10)


def states_i95(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five states with the most crashes whose description contains 'I-95'."""
    return top_states_where(spark, source_dir, _on("I-95"), 5)


def states_i10(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five states with the most crashes whose description contains 'I-10' (I-105 too)."""
    return top_states_where(spark, source_dir, _on("I-10"), 5)


def states_i5(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five states with the most crashes whose description contains 'I-5' (I-55, I-405 too)."""
    return top_states_where(spark, source_dir, _on("I-5"), 5)


def states_i75(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five states with the most crashes whose description contains 'I-75'."""
    return top_states_where(spark, source_dir, _on("I-75"), 5)


def states_i80(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five states with the most crashes whose description contains 'I-80'."""
    return top_states_where(spark, source_dir, _on("I-80"), 5)


def states_i90_snow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five states with the most snowy or blizzard crashes whose description contains 'I-90'."""
    return top_states_where(spark, source_dir, _snowy_on("I-90"), 5)


def states_i94_snow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five states with the most snowy or blizzard crashes whose description contains 'I-94'."""
    return top_states_where(spark, source_dir, _snowy_on("I-94"), 5)


def states_i80_snow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five states with the most snowy or blizzard crashes whose description contains 'I-80'."""
    return top_states_where(spark, source_dir, _snowy_on("I-80"), 5)


def states_i35_snow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five states with the most snowy or blizzard crashes whose description contains 'I-35'."""
    return top_states_where(spark, source_dir, _snowy_on("I-35"), 5)


def states_i70_snow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five states with the most snowy or blizzard crashes whose description contains 'I-70'."""
    return top_states_where(spark, source_dir, _snowy_on("I-70"), 5)
