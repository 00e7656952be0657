"""The four reports: table shape plus a set of rankings, computed from one read of the source.

A report declares the key of every section as a column of one projection and aggregates all
sections at once with ``GROUPING SETS``: one scan, one partial aggregation per input partition and
one shuffle of partial counts. The aggregate -- one row per key of every section -- is
checkpointed once; each section is then cut from it by its grouping id and finished by the same
function as the standalone query, so a section always equals that query.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashscope.functions.binning import temp_range
from crashscope.functions.dates import (
    clock_hour,
    parse_mdy_date,
    parse_wall_clock,
    weekday_name,
    year_text,
)
from crashscope.functions.predicates import snowy, snowy_or_blizzard
from crashscope.functions.routes import interstate_token
from crashscope.operators.counting import COUNT
from crashscope.operators.lineage import materialize
from crashscope.plans import chicago as chi
from crashscope.plans import nyc
from crashscope.plans.us import (
    ROUTES,
    SNOW_ROUTES,
    finish_city_ranking,
    finish_ranking,
    finish_top,
    finish_top_states_per_severity,
    us_table,
)
from crashscope.session import fresh_dir
from crashscope.sources import store
from crashscope.sources.readers import load_us

US_COLUMNS_WITH_YEAR = 47


class GroupedSections:
    """One grouping-sets aggregate and a way to cut out the rows of one grouping set.

    The aggregate (one row per key of every section, small whatever the input size) is
    checkpointed to the session's checkpoint folder as soon as it is built. Without that, Catalyst
    pushes each section's grouping-id filter below the aggregate and every section would scan the
    source again; with it, the source is read exactly once and the lineage is cut, so losing an
    executor later never re-reads the source.
    """

    def __init__(self, base: DataFrame, sets: dict, aggs: list):
        self.sets = sets
        self.columns = []
        for cols in sets.values():
            for c in cols:
                if c not in self.columns:
                    self.columns.append(c)
        self.agg = base.groupingSets(list(sets.values()), *self.columns).agg(
            F.count(F.lit(1)).alias(COUNT), *aggs, F.grouping_id().alias("_gid")
        )
        self.agg = materialize(self.agg)

    def gid(self, name: str) -> int:
        grouped = set(self.sets[name])
        n = len(self.columns)
        return sum(1 << (n - 1 - i) for i, c in enumerate(self.columns) if c not in grouped)

    def rows(self, name: str) -> DataFrame:
        return self.agg.where(F.col("_gid") == self.gid(name))


def _text(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("string")


def _shape_rows(all_rows: DataFrame, columns: int, with_grp: bool = True) -> DataFrame:
    # A global aggregate always yields one row, also when the grouping set of an empty table is
    # absent, so an empty source still reports 0 rows.
    total = all_rows.agg(F.coalesce(F.sum(COUNT), F.lit(0)).cast("bigint").alias(COUNT))
    parts = F.array(
        F.struct(F.lit("rows").alias("item"), F.col(COUNT).alias("value")),
        F.struct(F.lit("columns").alias("item"), F.lit(columns).cast("bigint").alias("value")),
    )
    out = total.select(F.lit("shape").alias("section"), F.inline(parts))
    if with_grp:
        out = out.withColumn("grp", F.lit(None).cast("string"))
    return out


def _section(df: DataFrame, name: str, item, grp=None, value=COUNT, rank=None, year=False):
    cols = [F.lit(name).alias("section")]
    if year:
        cols.append(F.col("year").cast("int").alias("year"))
    cols += [
        (_text(grp) if grp is not None else F.lit(None).cast("string")).alias("grp"),
        _text(item).alias("item"),
        F.col(value).cast("bigint").alias("value"),
    ]
    if rank is not False:
        cols.append((F.col(rank) if rank else F.lit(None)).cast("int").alias("rank"))
    return df.select(*cols)


def _union(parts):
    """Stack sections; a column a section lacks (such as ``rank`` in ``shape``) becomes NULL."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def _positive(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column) > 0).withColumn(COUNT, F.col(column))


# ---- US, all years ------------------------------------------------------------------------------


def report_us(spark: SparkSession, source_dir: str, full: bool = False) -> DataFrame:
    """Shape, severity counts and the headline US rankings, as ``(section, grp, item, value, rank)``.

    ``full=True`` adds the weather, Colorado and interstate rankings in the same single scan.
    """
    return us_report(us_table(spark, source_dir), full=full)


def us_report(us: DataFrame, full: bool = False) -> DataFrame:
    """:func:`report_us` over any DataFrame of the US layout (Parquet table or CSV delivery)."""
    start = parse_wall_clock("start_time")
    cols = {
        "severity": F.col("severity"),
        "state": F.col("state"),
        "city": F.col("city"),
        "hour": F.hour(start),
        "day_of_week": weekday_name(start),
        "year": F.year(start),
        "temp_range": temp_range("temperature"),
    }
    sets = {
        "all": [], "severity": ["severity"], "severity_state": ["severity", "state"],
        "hour": ["hour"], "day_of_week": ["day_of_week"], "city": ["city"], "state": ["state"],
        "year": ["year"], "temp_range": ["temp_range"],
    }
    aggs = []
    if full:
        w, d, co = F.col("weather_condition"), F.col("description"), F.col("state") == "CO"
        cols.update({
            "weather_condition": w,
            "co_weather": F.when(co, w),
            "co_wind": F.when(co, F.col("wind_direction")),
            "co_i70_weather": F.when(co & d.contains("I-70"), w),
            "interstate": interstate_token(d),
            "snow_interstate": F.when(snowy_or_blizzard(w), interstate_token(d)),
        })
        for key in ["weather_condition", "co_weather", "co_wind", "co_i70_weather", "interstate",
                    "snow_interstate"]:
            sets[key] = [key]
        conditions = {
            "us_states_heavy_rain": w == "Heavy Rain",
            "us_states_snow": snowy(w),
            "us_states_mostly_cloudy": w == "Mostly Cloudy",
            "us_states_fair": w == "Fair",
        }
        for r in ROUTES:
            conditions[f"us_states_{r.replace('-', '').lower()}"] = d.contains(r)
        for r in SNOW_ROUTES:
            conditions[f"us_states_{r.replace('-', '').lower()}_snow"] = (
                snowy_or_blizzard(w) & d.contains(r)
            )
        # Each condition becomes a boolean column of the projection and a conditional count.
        cols.update({f"_{name}": cond for name, cond in conditions.items()})
        aggs = [F.count(F.when(F.col(f"_{name}"), F.lit(1))).alias(name) for name in conditions]
    base = us.select(*[c.alias(n) for n, c in cols.items()])
    g = GroupedSections(base, sets, aggs)

    parts = [
        _shape_rows(g.rows("all"), US_COLUMNS_WITH_YEAR),
        _section(g.rows("severity"), "us_by_severity", "severity"),
        _section(finish_top_states_per_severity(g.rows("severity_state")),
                 "us_top_states_per_severity", "state", grp="severity"),
        _section(g.rows("hour"), "us_by_hour", "hour"),
        _section(g.rows("day_of_week"), "us_by_weekday", "day_of_week"),
        _section(finish_city_ranking(g.rows("city")), "us_city_ranking", "city", rank="rank"),
        _section(finish_ranking(g.rows("state"), "state"), "us_state_ranking", "state", rank="rank"),
        _section(g.rows("year"), "us_year_ranking", "year"),
        _section(finish_top(g.rows("temp_range"), "temp_range", 20), "us_top_temp_ranges",
                 "temp_range"),
    ]
    if full:
        parts += [
            _section(finish_top(g.rows("weather_condition"), "weather_condition", 20, drop_null=True),
                     "us_top_weather", "weather_condition"),
            _section(finish_top(g.rows("co_weather"), "co_weather", 10, drop_null=True),
                     "us_co_weather", "co_weather"),
            _section(finish_top(g.rows("co_wind"), "co_wind", 10, drop_null=True),
                     "us_co_wind", "co_wind"),
            _section(finish_top(g.rows("co_i70_weather"), "co_i70_weather", 10, drop_null=True),
                     "us_co_i70_weather", "co_i70_weather"),
            _section(finish_top(g.rows("interstate"), "interstate", 10, drop_null=True),
                     "us_top_interstates", "interstate"),
            _section(finish_top(g.rows("snow_interstate"), "snow_interstate", 10, drop_null=True),
                     "us_top_interstates_snow", "snow_interstate"),
        ]
        for name in conditions:
            k = 10 if name in ("us_states_heavy_rain", "us_states_snow",
                               "us_states_mostly_cloudy", "us_states_fair") else 5
            parts.append(_section(finish_top(_positive(g.rows("state"), name), "state", k),
                                  name, "state"))
    return _union(parts).select("section", "grp", "item", "value", "rank")


def report_us_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """The US report with every ranking of the catalogue: :func:`report_us` with ``full=True``."""
    return report_us(spark, source_dir, full=True)


# ---- US, per year -------------------------------------------------------------------------------

YEARLY_SECTIONS = [
    "us_top_temp_ranges", "us_top_weather", "us_top_states", "us_states_heavy_rain",
    "us_states_snow", "us_states_mostly_cloudy", "us_top_states_per_severity", "us_by_hour",
    "us_by_weekday",
]


def report_us_yearly(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Nine rankings computed separately within every year, as ``(section, year, grp, item, value)``.

    The export is first added to the year store (only years not yet stored), and the rankings read
    the store. Every section groups by year in the same aggregate, so each limit applies per year
    and the number of queries does not grow with the number of years.
    """
    return us_yearly_report(load_us(spark, source_dir), root)


def us_yearly_report(loaded: DataFrame, root: str | None = None) -> DataFrame:
    """:func:`report_us_yearly` over a loaded US DataFrame (with ``start_ts`` and ``year``)."""
    spark = loaded.sparkSession
    root = root or fresh_dir(spark, "us-store")
    store.append_missing_years(spark, loaded, root)
    stored = store.read_store(spark, root)
    w = F.col("weather_condition")
    base = stored.select(
        "year", "severity", "state", "weather_condition",
        F.hour("start_ts").alias("hour"),
        weekday_name("start_ts").alias("day_of_week"),
        temp_range("temperature").alias("temp_range"),
        (w == "Heavy Rain").alias("_heavy_rain"),
        snowy(w).alias("_snow"),
        (w == "Mostly Cloudy").alias("_mostly_cloudy"),
    )
    sets = {
        "temp_range": ["year", "temp_range"], "weather": ["year", "weather_condition"],
        "state": ["year", "state"], "severity_state": ["year", "severity", "state"],
        "hour": ["year", "hour"], "day_of_week": ["year", "day_of_week"],
    }
    aggs = [F.count(F.when(F.col(f"_{c}"), F.lit(1))).alias(c)
            for c in ["heavy_rain", "snow", "mostly_cloudy"]]
    g = GroupedSections(base, sets, aggs)
    per = ["year"]

    def sec(df, name, item, grp=None):
        return _section(df, name, item, grp=grp, rank=False, year=True)

    states = g.rows("state")
    parts = [
        sec(finish_top(g.rows("temp_range"), "temp_range", 20, per=per), "us_top_temp_ranges",
            "temp_range"),
        sec(finish_top(g.rows("weather"), "weather_condition", 20, per=per, drop_null=True),
            "us_top_weather", "weather_condition"),
        sec(finish_top(states, "state", 10, per=per), "us_top_states", "state"),
        sec(finish_top(_positive(states, "heavy_rain"), "state", 10, per=per),
            "us_states_heavy_rain", "state"),
        sec(finish_top(_positive(states, "snow"), "state", 10, per=per), "us_states_snow", "state"),
        sec(finish_top(_positive(states, "mostly_cloudy"), "state", 10, per=per),
            "us_states_mostly_cloudy", "state"),
        sec(finish_top_states_per_severity(g.rows("severity_state"), per=per),
            "us_top_states_per_severity", "state", grp="severity"),
        sec(g.rows("hour"), "us_by_hour", "hour"),
        sec(g.rows("day_of_week"), "us_by_weekday", "day_of_week"),
    ]
    return _union(parts).select("section", "year", "grp", "item", "value")


# ---- Chicago ------------------------------------------------------------------------------------


def report_chicago(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shape, year, weekday-number, hour and attribute breakdowns, as ``(section, grp, item, value)``."""
    return chicago_report(chi.chicago_table(spark, source_dir))


def chicago_report(c: DataFrame) -> DataFrame:
    """:func:`report_chicago` over any DataFrame of the Chicago layout."""
    cols = {
        "in_range": chi.in_text_range(),
        "year_text": year_text("crash_date"),
        "crash_day_of_week": F.col("crash_day_of_week"),
        "crash_hour": F.col("crash_hour"),
        **{a: F.col(a) for a in chi.BREAKDOWN_ATTRIBUTES},
    }
    sets = {
        "all": [], "year": ["in_range", "year_text"],
        "weekday": ["in_range", "crash_day_of_week"], "hour": ["crash_hour"],
        **{a: [a] for a in chi.BREAKDOWN_ATTRIBUTES},
    }
    g = GroupedSections(c.select(*[v.alias(k) for k, v in cols.items()]), sets, [])

    def sec(df, name, item, grp=None):
        return _section(df, name, item, grp=grp, rank=False)

    ranged = F.col("in_range")
    parts = [
        _shape_rows(g.rows("all"), len(c.columns)),
        sec(g.rows("year").where(ranged), "chicago_by_year", "year_text"),
        sec(g.rows("weekday").where(ranged), "chicago_by_weekday_number", "crash_day_of_week"),
        sec(g.rows("hour"), "chicago_by_hour", "crash_hour"),
    ]
    for a in chi.BREAKDOWN_ATTRIBUTES:
        parts.append(sec(g.rows(a).where(F.col(a).isNotNull()), "chicago_breakdowns", a,
                         grp=F.lit(a)))
    return _union(parts).select("section", "grp", "item", "value")


# ---- New York City ------------------------------------------------------------------------------


def report_nyc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shape plus year, weekday, hour, pedestrian, borough and vehicle results for text years
    2016-2023, as ``(section, item, value)``."""
    return nyc_report(nyc.nyc_table(spark, source_dir))


def nyc_report(n: DataFrame) -> DataFrame:
    """:func:`report_nyc` over any DataFrame of the NYC layout."""
    cols = {
        "in_range": nyc.in_text_range(),
        "year_text": year_text("crash_date"),
        "day_of_week": weekday_name(parse_mdy_date("crash_date")),
        "hour_of_day": clock_hour("crash_time"),
        "borough": F.col("borough"),
        "vehicle_type": F.lower("vehicle_type_code_1"),
        "number_of_pedestrians_injured": F.col("number_of_pedestrians_injured"),
        "number_of_pedestrians_killed": F.col("number_of_pedestrians_killed"),
    }
    sets = {
        "all": [], "year": ["in_range", "year_text"], "weekday": ["in_range", "day_of_week"],
        "hour": ["in_range", "hour_of_day"], "borough": ["in_range", "borough"],
        "vehicle": ["in_range", "vehicle_type"],
    }
    base = n.select(*[v.alias(k) for k, v in cols.items()])
    g = GroupedSections(base, sets, [nyc.pedestrian_sum().alias("pedestrians")])
    ranged = F.col("in_range")

    def sec(df, name, item, value=COUNT):
        return _section(df, name, item, value=value, rank=False).drop("grp")

    parts = [
        _shape_rows(g.rows("all"), len(n.columns), with_grp=False),
        sec(g.rows("year").where(ranged), "nyc_by_year", "year_text"),
        sec(g.rows("weekday").where(ranged), "nyc_by_weekday", "day_of_week"),
        sec(g.rows("hour").where(ranged), "nyc_by_hour", "hour_of_day"),
        sec(g.rows("year").where(ranged), "nyc_pedestrian_casualties", "year_text",
            value="pedestrians"),
        sec(g.rows("borough").where(ranged & F.col("borough").isNotNull()), "nyc_by_borough",
            F.lower("borough")),
        sec(g.rows("vehicle").where(ranged & F.col("vehicle_type").isNotNull()),
            "nyc_by_vehicle_type", "vehicle_type"),
    ]
    return _union(parts).select("section", "item", "value")


def show_sections(report: DataFrame) -> None:
    """Print each section of a report in full under its name (one row per key)."""
    for (name,) in report.select("section").distinct().orderBy("section").collect():
        print(f"== {name}")
        section = report.where(F.col("section") == name).drop("section")
        section.show(section.count(), truncate=False)


def write_sections(report: DataFrame, path: str) -> None:
    """Write a report as Parquet with one folder per section."""
    report.write.mode("overwrite").partitionBy("section").parquet(path)
