"""How many earthquakes to expect in each one-degree cell of the globe, from where they were so far.

Every past event spreads a weight of one over all cells, most of it nearby. To do this for
any number of events, those within a twentieth of a degree (5.5 km) of each other are
taken together at their mean position. The kernel is 50 km wide, so a cell's sum changes
by less than 0.5 percent. The work thus grows with the places where events happen.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.functions.geo import EARTH_RADIUS_KM

KERNEL_KM = 50.0
SPOTS_PER_DEGREE = 20
#: Places that one task spreads over the globe, in about ten seconds.
TASK_SPOTS = 4000


def cell_of(latitude: Column, longitude: Column) -> list[Column]:
    """``cell_lat`` and ``cell_lon``, the floors of both; the pole belongs to the cells below it, and 180 degrees east is west."""
    return [
        F.least(F.floor(latitude), F.lit(89)).cast("int").alias("cell_lat"),
        F.floor(_west_to_east(longitude)).cast("int").alias("cell_lon"),
    ]


def _west_to_east(longitude: Column) -> Column:
    return F.when(longitude.between(-180, 180) & (longitude != 180), longitude).otherwise(F.pmod(longitude + 180, F.lit(360.0)) - 180)


def globe(spark: SparkSession) -> DataFrame:
    """All 64,800 cells."""
    return spark.range(180 * 360).select(
        (F.floor(F.col("id") / 360) - 90).cast("int").alias("cell_lat"), (F.col("id") % 360 - 180).cast("int").alias("cell_lon")
    )


def spread(latitude: float, longitude: float) -> np.ndarray:
    """The weight that an event gives to each cell, by rows of latitude from the south; they sum to one."""
    lat, lon = np.radians(np.arange(-89.5, 90)), np.radians(np.arange(-179.5, 180))
    here = np.radians(latitude)
    a = (np.sin((lat - here) / 2) ** 2)[:, None] + np.outer(np.cos(lat) * np.cos(here), np.sin((lon - np.radians(longitude)) / 2) ** 2)
    km = 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(a, 1.0)))
    weight = np.cos(lat)[:, None] / (km**2 + KERNEL_KM**2) ** 1.5
    return weight / weight.sum()


def _spread_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((180, 360))
    for batch in batches:
        for latitude, longitude, n in zip(*(batch[c].to_numpy(zero_copy_only=False) for c in ("latitude", "longitude", "n"))):
            total += n * spread(latitude, longitude)
    if total.any():
        south, west = np.divmod(np.arange(total.size, dtype=np.int32), np.int32(360))
        yield pa.record_batch({"cell_lat": south - np.int32(90), "cell_lon": west - np.int32(180), "weight": total.ravel()})


def expected_counts(past: DataFrame, test_per_past: float) -> DataFrame:
    """(``cell_lat``, ``cell_lon``, ``expected_n``) from past events with a position.

    ``test_per_past`` is the length of the period to forecast divided by that of the past.
    """
    east = _west_to_east(F.col("longitude"))
    spots = past.groupBy(F.floor(F.col("latitude") * SPOTS_PER_DEGREE).alias("y"), F.floor(east * SPOTS_PER_DEGREE).alias("x")).agg(
        F.avg("latitude").alias("latitude"), F.avg(east).alias("longitude"), F.count(F.lit(1)).alias("n")
    )
    cores = past.sparkSession.sparkContext.defaultParallelism
    tasks = max(cores, -(-spots.count() // TASK_SPOTS))
    weights = spots.repartition(tasks, "y", "x").mapInArrow(_spread_all, "cell_lat int, cell_lon int, weight double")
    return weights.groupBy("cell_lat", "cell_lon").agg((F.sum("weight") * F.lit(test_per_past)).alias("expected_n"))


def forecast(events: DataFrame, begin_us: int, split_us: int, end_us: int) -> DataFrame:
    """Expected and observed numbers of events from ``split_us`` to ``end_us``, for every cell of the globe.

    ``events`` have ``origin_time``, ``latitude`` and ``longitude``; those without a position
    on the globe are left out. Instants are in microseconds since 1970. The past begins at
    ``begin_us``; if it has no length, nothing is expected.
    """
    located = events.where(F.col("latitude").between(-90, 90) & F.col("longitude").isNotNull() & ~F.isnan("longitude"))
    is_past = F.unix_micros("origin_time") < split_us
    ratio = (end_us - split_us) / (split_us - begin_us) if split_us > begin_us else 0.0
    place = cell_of(F.col("latitude"), F.col("longitude"))
    seen = located.where(~is_past).groupBy(*place).agg(F.count(F.lit(1)).alias("observed_n"))
    cell = ["cell_lat", "cell_lon"]
    expected = expected_counts(located.where(is_past), ratio)
    return globe(events.sparkSession).join(expected, cell, "left").join(seen, cell, "left").select(
        *cell, F.coalesce("expected_n", F.lit(0.0)).alias("expected_n"), F.coalesce("observed_n", F.lit(0)).cast("long").alias("observed_n")
    )


def _log_factorial(n: Column) -> Column:
    """ln n!, by Stirling's series where the factorial exceeds 64 bits."""
    x = F.greatest(n, F.lit(21)).cast("double")
    series = x * F.ln(x) - x + F.ln(2 * math.pi * x) / 2 + 1 / (12 * x) - 1 / (360 * x * x * x)
    return F.when(n <= 20, F.ln(F.factorial(F.least(n, F.lit(20)).cast("int")))).otherwise(series)


def likelihoods(cells: DataFrame) -> DataFrame:
    """One row: Poisson log-likelihoods of the observed numbers under the forecast, and if as many were spread evenly over the globe.

    Both are NULL if nothing is expected.
    """
    n, area = F.col("observed_n"), F.cos(F.radians(F.col("cell_lat") + 0.5))
    sums = cells.agg(
        F.sum(n).alias("n_observed"), F.sum("expected_n").alias("n_expected"), F.sum(area).alias("globe"),
        F.sum(n * F.ln("expected_n")).alias("forecast"), F.sum(n * F.ln(area)).alias("even"), F.sum(_log_factorial(n)).alias("ways"),
    )
    common = F.col("n_expected") + F.col("ways")
    even = F.col("n_observed") * (F.ln("n_expected") - F.ln("globe")) + F.col("even")
    return sums.select(
        "n_observed", "n_expected",
        F.when(F.col("n_expected") > 0, F.col("forecast") - common).alias("log_likelihood"), (even - common).alias("even_log_likelihood"),
    )
