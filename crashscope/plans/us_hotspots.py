"""Areas of the map where crashes concentrate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashscope.operators import connected_components, kept
from crashscope.sources.readers import load_us

#: Half of a cell's eight neighbours; the other half sees the cell as theirs.
STEPS = ((0, 1), (1, -1), (1, 0), (1, 1))


def hotspot_areas(spark: SparkSession, source_dir: str, cells_per_degree: int = 10, busy: int = 5) -> DataFrame:
    """Areas of neighbouring map cells that hold at least ``busy`` crashes each, named by their least cell.

    Crashes without finite coordinates are left out. Crashes are counted per cell first, so that the
    areas are joined from cells, whose number the size of the map bounds.
    """
    def index(column: str):
        return F.floor(cells_per_degree * F.col(column).cast("double")).cast("int")

    def finite(column: str):
        return F.abs(column) < float("inf")

    placed = load_us(spark, source_dir).where(finite("start_lat") & finite("start_lng"))
    counted = placed.groupBy(index("start_lat").alias("lat"), index("start_lng").alias("lng")).agg(F.count("*").alias("n"))
    cells = kept(counted.where(F.col("n") >= busy).select(F.struct("lat", "lng").alias("cell"), "n"), "cells")
    beside = F.explode(F.array(*[
        F.struct((F.col("cell.lat") + up).alias("lat"), (F.col("cell.lng") + right).alias("lng")) for up, right in STEPS]))
    links = cells.select(F.col("cell").alias("from"), beside.alias("cell")).join(cells, "cell", "left_semi")
    areas = cells.join(connected_components(links), F.col("cell") == F.col("node"), "left")
    return areas.groupBy(F.coalesce("root", "cell").alias("least")).agg(
        F.count("*").alias("cell_count"), F.sum("n").alias("crash_count")).select(
        F.col("least.lat").alias("cell_lat"), F.col("least.lng").alias("cell_lng"), "cell_count", "crash_count")
