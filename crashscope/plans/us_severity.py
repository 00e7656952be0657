"""How weather, hour and road features raise or lower the odds of a severe crash."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashscope.operators.counting import COUNT
from crashscope.operators.lineage import kept
from crashscope.sources.readers import load_us

ROAD_FEATURES = ["amenity", "bump", "crossing", "give_way", "junction", "no_exit", "railway", "roundabout",
                 "station", "stop", "traffic_calming", "traffic_signal", "turning_loop"]


def fit_odds(cases: DataFrame, size: int, penalty: float = 1.0, tolerance: float = 1e-12) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients of a logistic regression on 0/1 indicators, and how many rows have each indicator.

    ``cases`` has ``(having, n, hits)``: the numbers of the indicators that a kind of row has, how many
    rows there are and how many of them are hits. The coefficients, of which the first is the intercept,
    minimise the negative log-likelihood plus half of ``penalty`` times their squares. In every round
    (Newton's method) each task adds up its part of the slope and curvature; only these small sums reach
    the driver.
    """
    spark = cases.sparkSession

    def sums(at: np.ndarray) -> np.ndarray:
        """Loss, then slope, row counts and curvature, added up over all cases."""
        shared = spark.sparkContext.broadcast(at)

        def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(1 + 2 * size + size * size)
            for batch in batches:
                has = np.zeros((len(batch), size))
                for row, having in enumerate(batch["having"]):
                    has[row, having] = 1
                n, hits = batch["n"].to_numpy(float), batch["hits"].to_numpy(float)
                log_odds = has @ shared.value
                chance = 1 / (1 + np.exp(-log_odds))
                curve = (has * (n * chance * (1 - chance))[:, None]).T @ has
                total += np.concatenate([[n @ np.logaddexp(0, log_odds) - hits @ log_odds], has.T @ (n * chance - hits), has.T @ n, curve.ravel()])
            yield pd.DataFrame({"place": np.arange(len(total)), "value": total})

        found = np.zeros(1 + 2 * size + size * size)
        for row in cases.mapInPandas(part, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).collect():
            found[row["place"]] = row["value"]
        found[0] += penalty / 2 * at @ at
        found[1 : 1 + size] += penalty * at
        return found

    at = np.zeros(size)
    here = sums(at)
    while True:
        curve = here[1 + 2 * size :].reshape(size, size) + penalty * np.eye(size)
        step = np.linalg.solve(curve, here[1 : 1 + size])
        there = sums(at - step)
        while there[0] > here[0] * (1 + 1e-12) + 1e-12 and np.abs(step).max() > tolerance:
            step = step / 2
            there = sums(at - step)
        at, here = at - step, there
        if np.abs(step).max() <= max(tolerance, 1e-10):
            return at, here[1 + size : 1 + 2 * size]


def severity_factors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The odds ratio of a severe crash (severity 3 or more) for every road feature, weather condition and hour.

    Crashes alike in all of these are counted first, so the rounds of the fit run over their kinds, whose
    number has a limit, however many crashes there are.
    """
    crashes = load_us(spark, source_dir).where("severity is not null")
    flags = [F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ROAD_FEATURES]
    kinds = crashes.select(*flags, "weather_condition", F.hour("start_ts").alias("hour"), (F.col("severity") >= 3).cast("long").alias("severe"))
    kinds = kept(kinds.groupBy(*ROAD_FEATURES, "weather_condition", "hour").agg(F.count("*").alias("n"), F.sum("severe").alias("hits")), "kinds")

    factors = [(feature, "true") for feature in ROAD_FEATURES]
    for factor in ("weather_condition", "hour"):
        found = kinds.select(F.col(factor).cast("string").alias("value")).distinct().where("value is not null").collect()
        factors += sorted((factor, row["value"]) for row in found)
    numbers = spark.createDataFrame([(*factor, i + 1) for i, factor in enumerate(factors)], "factor string, value string, number int")
    cases = kinds.select("*", *[F.when(F.col(c), F.lit(i + 1)).alias(f"_{c}") for i, c in enumerate(ROAD_FEATURES)])
    for factor in ("weather_condition", "hour"):
        named = numbers.where(F.col("factor") == factor).select(F.col("value").alias(f"{factor}_value"), F.col("number").alias(f"_{factor}"))
        cases = cases.join(F.broadcast(named), F.col(factor).cast("string") == F.col(f"{factor}_value"), "left")
    having = F.array_compact(F.array(F.lit(0), *[F.col(f"_{c}") for c in [*ROAD_FEATURES, "weather_condition", "hour"]]))
    coefficients, counts = fit_odds(kept(cases.select(having.alias("having"), "n", "hits"), "cases"), len(factors) + 1)
    rows = [(*factor, int(n), float(np.exp(b))) for factor, n, b in zip(factors, counts[1:], coefficients[1:])]
    return spark.createDataFrame(rows, f"factor string, value string, {COUNT} bigint, odds_ratio double")
