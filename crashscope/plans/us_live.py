"""State and city rankings that are kept current as US crashes are delivered."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashscope.operators.counting import COUNT, rank_by_count
from crashscope.operators.live_counts import apply_delivery, live_counts
from crashscope.session import fresh_dir
from crashscope.sources.readers import read_table


def deliver_crashes(crashes: DataFrame, root: str) -> None:
    """Bring the rankings stored at ``root`` up to date with a delivery of new and corrected US crashes."""
    apply_delivery(crashes, root, "id", {"state": F.col("state"), "city": F.col("city")})


def current_rankings(spark: SparkSession, root: str) -> DataFrame:
    """Every state and city with its crashes and rank, as of the last delivery."""
    return rank_by_count(live_counts(spark, root), "section").select("section", "item", COUNT, "rank")


def live_rankings(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Store the rankings of the US export, bring them up to date with the later delivery, and read them."""
    root = root or fresh_dir(spark, "live-rankings")
    for table in ("us_crashes", "us_crash_delivery"):
        deliver_crashes(read_table(spark, source_dir, table), root)
    return current_rankings(spark, root)
