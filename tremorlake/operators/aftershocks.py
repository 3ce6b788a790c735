"""How the rate of aftershocks decays after large mainshocks: the modified Omori law, fitted by maximum likelihood.

The rate after ``t`` days is ``k / (t + c)^p``. Of a whole sequence its likelihood needs only
the number of aftershocks and ``S(c)``, the sum of ``ln(t + c)``. As a function of ``ln c``
that sum is so smooth that its values at 40 Chebyshev points give it everywhere to the
last digits. So a sequence of any size is reduced to 40 sums, which are added up where the
aftershocks lie, and only these meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.geo import KM_PER_DEGREE, haversine_km
from tremorlake.operators.spacetime import DAY_SECONDS, cell_of, cells_in_reach

C_RANGE, P_RANGE = (0.001, 1.0), (0.5, 2.0)
NODES = 40
LEAST_AFTERSHOCKS = 20
FIT = "report_id long, net string, mag double, n_aftershocks long, k double, c double, p double, log_likelihood double"


def _nodes() -> np.ndarray:
    """The points of ``ln c`` at which the sums are taken."""
    low, high = np.log(C_RANGE)
    return (low + high) / 2 + (high - low) / 2 * np.cos(np.pi * (np.arange(NODES) + 0.5) / NODES)


def interpolated(sums: np.ndarray, at: np.ndarray) -> np.ndarray:
    """``S`` at points of ``ln c``, from its values at the nodes."""
    nodes = _nodes()
    weights = (-1.0) ** np.arange(NODES) * np.sin(np.pi * (np.arange(NODES) + 0.5) / NODES)
    gap = np.asarray(at, float)[:, None] - nodes
    exact = np.isclose(gap, 0, atol=1e-14)
    parts = weights / np.where(exact, 1.0, gap)
    found = parts @ sums / parts.sum(axis=1)
    return np.where(exact.any(axis=1), sums[exact.argmax(axis=1)], found)


def integral(c: np.ndarray, p: np.ndarray, days: float) -> np.ndarray:
    """The integral of ``(t + c)^-p`` from 0 to ``days``."""
    span, q = np.log((days + c) / c), 1 - p
    near = np.abs(q) < 1e-9
    return c**q * np.where(near, span, np.expm1(q * span) / np.where(near, 1.0, q))


def fit_decay(n: int, sums: np.ndarray, days: float) -> tuple[float, float, float, float]:
    """``k``, ``c``, ``p`` of greatest likelihood, and its logarithm.

    For each ``c`` and ``p`` the best ``k`` is known: it makes the expected number of
    aftershocks the observed one. The two others are searched on a grid that closes in on
    the best point.
    """
    (low_x, high_x), (low_p, high_p) = np.log(C_RANGE), P_RANGE
    x, p, step_x, step_p = (low_x + high_x) / 2, (low_p + high_p) / 2, (high_x - low_x) / 2, (high_p - low_p) / 2
    while True:
        xs = np.clip(x + step_x * np.linspace(-1, 1, 33), low_x, high_x)
        ps = np.clip(p + step_p * np.linspace(-1, 1, 33), low_p, high_p)
        grid_x, grid_p = np.meshgrid(xs, ps, indexing="ij")
        k = n / integral(np.exp(grid_x), grid_p, days)
        likelihood = n * np.log(k) - grid_p * interpolated(sums, xs)[:, None] - n
        i, j = np.unravel_index(likelihood.argmax(), likelihood.shape)
        x, p = xs[i], ps[j]
        if step_x < 1e-7 and step_p < 1e-7:
            return float(k[i, j]), float(np.exp(x)), float(p), float(likelihood[i, j])
        step_x, step_p = step_x / 4, step_p / 4


def near_reports(reports: DataFrame, shocks: DataFrame, max_km: float, max_days: float) -> DataFrame:
    """Reports of the same network near each of ``shocks`` in space and time: columns ``m_…`` of the shock, and the report's."""
    columns = ("report_id", "net", "mag", "t", "latitude", "longitude")
    bucket, band = max_days * DAY_SECONDS, max(max_km / KM_PER_DEGREE, 0.01)
    reach = cells_in_reach(
        shocks.select(*[F.col(c).alias("m_" + c) for c in columns]), F.col("m_t"), F.col("m_latitude"), F.col("m_longitude"),
        F.lit(max_days * DAY_SECONDS), F.lit(float(max_km)), bucket, band,
    )
    there = reports.select(*columns, *cell_of(F.col("t"), F.col("latitude"), F.col("longitude"), bucket, band))
    pairs = F.broadcast(reach) if _few(shocks) else reach
    apart = F.abs(F.col("t") - F.col("m_t"))
    distance = haversine_km(F.col("m_latitude"), F.col("m_longitude"), F.col("latitude"), F.col("longitude"))
    return there.join(pairs, ["_tb", "_lb", "_ob"]).where(
        (F.col("net") == F.col("m_net")) & (F.col("report_id") != F.col("m_report_id"))
        & (apart <= F.lit(max_days * DAY_SECONDS)) & (distance <= F.lit(float(max_km)))
    )


def _few(shocks: DataFrame) -> bool:
    """Whether the shocks are few enough (a few MB with all their cells) to be sent to every task."""
    return shocks.limit(10_001).count() <= 10_000


def omori_decay(reports: DataFrame, min_mag: float = 6.0, max_km: float = 50.0, max_days: float = 30.0) -> DataFrame:
    """One row per mainshock: ``report_id``, ``net``, ``mag``, ``n_aftershocks``, ``k``, ``c``, ``p``, ``log_likelihood``.

    A mainshock has at least ``min_mag`` and no larger report of its network near it, nor an
    equal one of smaller id. Its aftershocks are the later ones near it. With under 20 of
    them nothing is fitted. Reports without a position take no part.
    """
    found = reports.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).withColumn("t", F.unix_micros("origin_time") / F.lit(1e6))
    large = found.where(F.col("mag") >= min_mag)
    outranks = (F.col("mag") > F.col("m_mag")) | ((F.col("mag") == F.col("m_mag")) & (F.col("report_id") < F.col("m_report_id")))
    followers = near_reports(large, large, max_km, max_days).where(outranks).select(F.col("m_report_id").alias("report_id")).distinct()
    main = large.join(followers, "report_id", "left_anti")
    later = near_reports(found, main, max_km, max_days).where(F.col("t") > F.col("m_t"))
    days = (F.col("t") - F.col("m_t")) / F.lit(DAY_SECONDS)
    sums = later.groupBy(F.col("m_report_id").alias("report_id")).agg(F.count(F.lit(1)).alias("n"), *_log_sums(days))
    rows = main.select("report_id", "net", "mag").join(sums, "report_id", "left").select(
        "report_id", "net", "mag", F.coalesce("n", F.lit(0)).cast("long").alias("n_aftershocks"), F.array(*[f"s{i}" for i in range(NODES)]).alias("sums")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fits = [
                fit_decay(n, np.array(s), max_days) if n >= LEAST_AFTERSHOCKS else (None,) * 4
                for n, s in zip(b.column(3).to_pylist(), b.column(4).to_pylist())
            ]
            fitted = [pa.array([f[i] for f in fits], pa.float64()) for i in range(4)]
            yield pa.RecordBatch.from_arrays([*b.columns[:4], *fitted], [*b.schema.names[:4], "k", "c", "p", "log_likelihood"])

    return rows.mapInArrow(run, FIT)


def _log_sums(days: Column) -> list[Column]:
    return [F.sum(F.log(days + F.lit(float(c)))).alias(f"s{i}") for i, c in enumerate(np.exp(_nodes()))]
