"""Typical daily load shapes: all days of all series sorted into a few profiles, whatever their size."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.current import current_readings
from gridcast.plans.tables import open_store
from gridcast.sources.files import LOCAL_ZONE
from gridcast.sources.store import stage

DAY = 24
#: Profiles are settled when at most this share of days lies nearer to another centre than to its own.
MOST_MISPLACED = 0.005
#: Days that the first guess of the centres is made from; the final centres come from all days.
STARTING_DAYS = 5000
#: Shapes closer than this are the same but for rounding.
SAME_SHAPE = 1e-9


def day_shapes(current: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """``(series_id, day, shape)`` of local days with a finite value for all 24 hours, not all zero.

    ``shape`` holds the day's values in time order, divided by their root mean square.
    """
    local = F.from_utc_timestamp("ts", zone)
    finite = F.abs("value") < float("inf")  # neither NULL nor NaN, which counts as greater
    hourly = current.where(finite & (F.date_trunc("hour", "ts") == F.col("ts")))
    days = hourly.groupBy("series_id", F.to_date(local).alias("day")).agg(F.array_sort(F.collect_list(F.struct("ts", "value"))).alias("hours"))
    values = days.where(F.size("hours") == DAY).select("series_id", "day", F.transform("hours", lambda h: h["value"]).alias("shape"))
    # By the greatest value first, so that squares of huge values stay finite.
    for size in (F.array_max(F.transform("shape", F.abs)), F.sqrt(F.aggregate("shape", F.lit(0.0), lambda a, x: a + x * x) / DAY)):
        values = values.withColumn("size", size).where("size > 0").withColumn("shape", F.transform("shape", lambda x: x / F.col("size")))
    return values.drop("size")


def _distances(shapes: pd.Series, centres: np.ndarray) -> np.ndarray:
    days = np.vstack(shapes.to_numpy()) if len(shapes) else np.empty((0, DAY))
    return np.stack([np.sqrt(((days - centre) ** 2).sum(axis=1)) for centre in centres], axis=1)


def nearest(centres: np.ndarray) -> Column:
    """Index of the centre nearest to ``shape``."""
    return F.pandas_udf(lambda shapes: pd.Series(_distances(shapes, centres).argmin(axis=1)), "int")("shape")


def distance_to(centres: np.ndarray, index: str) -> Column:
    """Distance from ``shape`` to the centre that the column ``index`` names."""
    def measure(shapes: pd.Series, own: pd.Series) -> pd.Series:
        return pd.Series(_distances(shapes, centres)[np.arange(len(own)), own.to_numpy()])

    return F.pandas_udf(measure, "double")("shape", index)


def first_guess(shapes: pd.Series, k: int, rounds: int = 20) -> np.ndarray:
    """Up to ``k`` centres of a few days: distant days are likelier to start a profile, then centres move to their days' means."""
    days, rng = np.vstack(shapes.to_numpy()), np.random.default_rng(7)
    centres = days[:1]
    while len(centres) < k:
        away = _distances(shapes, centres).min(axis=1) ** 2
        if away.max() <= SAME_SHAPE**2:
            break
        centres = np.vstack([centres, days[rng.choice(len(days), p=away / away.sum())]])
    for _ in range(rounds):
        own = _distances(shapes, centres).argmin(axis=1)
        centres = np.array([days[own == i].mean(axis=0) for i in np.unique(own)])
    return centres


def settle(shapes: DataFrame, centres: np.ndarray, k: int, most_rounds: int = 200) -> tuple[DataFrame, np.ndarray, list[int]]:
    """Move centres to the means of their days until hardly a day is misplaced.

    Returns the days with the index ``own`` of their profile, the profiles' means and their
    numbers of days. A profile left without days gets the day farthest from its centre,
    so there are ``k`` of them unless there are fewer different shapes.
    """
    for _ in range(most_rounds):
        placed = shapes.withColumn("own", nearest(centres))
        rows = placed.groupBy("own").agg(F.count(F.lit(1)).alias("n"), F.array(*[F.avg(F.col("shape")[h]) for h in range(DAY)]).alias("mean")).orderBy("own").collect()
        means = np.array([r.mean for r in rows])
        index = F.element_at(F.create_map(*[F.lit(x) for i, r in enumerate(rows) for x in (r.own, i)]), F.col("own"))
        placed = placed.withColumn("own", index)
        far = placed.withColumn("distance", distance_to(means, "own")).agg(
            F.max("distance").alias("distance"), F.max_by("shape", "distance").alias("shape"), F.avg((nearest(means) != F.col("own")).cast("int")).alias("misplaced")
        ).first()
        if len(rows) < k and far.distance > SAME_SHAPE:
            centres = np.vstack([means, far.shape])
        elif far.misplaced <= MOST_MISPLACED:
            return placed, means, [r.n for r in rows]
        else:
            centres = means
    raise RuntimeError(f"profiles did not settle in {most_rounds} rounds")


def load_profiles(spark: SparkSession, folder: str, k: int = 6, store: str | None = None) -> DataFrame:
    """Sort the whole days of all series into ``k`` profiles, the largest first, and store each profile's centre.

    Returns each day's profile and its distance from that profile's mean shape. Only the
    centres, ``k`` times 24 numbers, pass through the driver.
    """
    ts = open_store(spark, folder, store, "load_profiles")
    shapes = stage(day_shapes(current_readings(ts.read("readings"))), ts.staging("shapes"))
    if shapes.isEmpty():
        return shapes.select("series_id", "day", F.lit(None).cast("int").alias("profile"), F.lit(None).cast("double").alias("distance"))
    some = shapes.orderBy(F.xxhash64("series_id", "day")).limit(STARTING_DAYS).select("shape").toPandas()["shape"]
    placed, means, sizes = settle(shapes, first_guess(some, k), k)
    order = np.argsort([-n for n in sizes], kind="stable")
    centres = [(rank + 1, int(sizes[i]), [float(x) for x in means[i]]) for rank, i in enumerate(order)]
    spark.createDataFrame(centres, "profile int, n_days long, centre array<double>").write.mode("overwrite").parquet(ts.path("load_profiles"))
    number = F.array(*[F.lit(int(rank) + 1) for rank in np.argsort(order)])[F.col("own")]
    return stage(placed.select("series_id", "day", number.alias("profile"), distance_to(means, "own").alias("distance")), ts.staging("profiles"))
