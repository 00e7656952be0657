"""Days with far more crashes than usual, and how long crashes hold up traffic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashscope.functions.dates import parse_wall_clock_seconds, wall_clock_number
from crashscope.operators.counting import COUNT
from crashscope.operators.lineage import kept
from crashscope.operators.ordering import numbered, running
from crashscope.sources.readers import load_us, read_table


def _median(values: Column) -> Column:
    """Median of an array of numbers; of an even number of values, the mean of the middle two."""
    ordered, n = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def unusual_days(spark: SparkSession, source_dir: str, weeks: int = 6, spreads: float = 3.0) -> DataFrame:
    """Days on which a state had far more crashes than on the same weekday in the weeks around it.

    A day is unusual above the median of these days by more than ``spreads`` spreads, where the spread
    is at least what chance alone gives. Medians keep one wild day from hiding another. Everything after
    the counts per state and day works on as many rows as there are states and days.
    """
    crashes = load_us(spark, source_dir).where("start_ts is not null").select("state", F.to_date("start_ts").alias("day"), "id")
    counts = kept(crashes.distinct().groupBy("state", "day").agg(F.count("id").alias(COUNT)), "days")
    first, last = counts.agg(F.min("day"), F.max("day")).first()
    steps = F.array(*[F.lit(7 * week) for week in range(-weeks, weeks + 1) if week])
    others = counts.select("state", F.explode(F.transform(steps, lambda step: F.date_add("day", step))).alias("_day"), F.col(COUNT).alias("other"))
    others = others.groupBy(F.col("state").alias("_state"), "_day").agg(F.collect_list("other").alias("others"))
    inside = F.size(F.filter(steps, lambda step: F.date_add("day", step).between(F.lit(first), F.lit(last))))
    seen = F.coalesce("others", F.array().cast("array<bigint>"))
    same = F.col("state").eqNullSafe(F.col("_state")) & (F.col("day") == F.col("_day"))
    compared = counts.join(others, same, "left").select(
        "state", "day", COUNT, F.concat(seen, F.array_repeat(F.lit(0).cast("bigint"), inside - F.size(seen))).alias("others"))
    expected = compared.where(F.size("others") > 0).withColumn("expected", _median(F.col("others")))
    deviation = _median(F.transform("others", lambda n: F.abs(n - F.col("expected"))))
    # Stored before the filter, which Spark would otherwise push below the medians and compute them again.
    found = kept(expected.select("state", "day", COUNT, "expected", F.greatest(F.lit(1.0), F.sqrt("expected"), 1.4826 * deviation).alias("spread")), "judged")
    return found.where(F.col(COUNT) > F.col("expected") + spreads * F.col("spread")).select("state", "day", COUNT, "expected", "spread")


def clearance_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typical and long durations of crashes per state and severity, both exact.

    Equal durations are counted first. The counts are then added up in the order of durations over many
    tasks, so a state with a large share of all crashes isn't sorted in one.
    """
    start, end = [wall_clock_number(parse_wall_clock_seconds(c)) for c in ("start_time", "end_time")]
    lasting = read_table(spark, source_dir, "us_crashes").select(F.struct("state", "severity").alias("place_of"), (end - start).cast("long").alias("seconds"))
    counts = lasting.where("seconds > 0").groupBy("place_of", "seconds").agg(F.count("*").alias("n"))
    reached = kept(running(numbered(counts, "place_of", ["seconds"]), "place_of", {"upto": F.col("n")}), "durations")
    totals = reached.groupBy("place_of").agg(F.sum("n").alias(COUNT))

    def least(tenths: int) -> Column:
        return F.min(F.when(F.col("upto") * 10 >= F.col(COUNT) * tenths, F.col("seconds"))) / 60

    return reached.join(totals, "place_of").groupBy("place_of", COUNT).agg(least(5).alias("median_minutes"), least(9).alias("p90_minutes")).select(
        "place_of.state", "place_of.severity", COUNT, "median_minutes", "p90_minutes")
