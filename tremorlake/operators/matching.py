"""Which reports of different networks describe one physical event: mutual nearest neighbours.

Every network locates an event for itself. Of the reports near one in time and space,
the nearest from each other network is its partner there if the choice is mutual.

The nearest is the one with the fewest seconds apart, so it is found by looking outwards
from a report's time along each network's reports, and the look ends at the first that is
near enough in space. In a crowd of thousands of reports that is the first or second one,
where a join would build all pairs of the crowd.

For this, tasks need neighbouring reports together, in order of time. The globe is cut
into tiles and each tile's time into runs of a few thousand reports, along bounds of the
greatest time apart. A report also goes to the tiles and runs that its reach touches. So
one busy region is spread over many tasks, and quiet ones share theirs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.functions.geo import EARTH_RADIUS_KM, KM_PER_DEGREE, haversine_km
from tremorlake.operators.graph import connected_components

#: Edge of a tile in degrees, and reports that a run holds at least before the next one begins.
TILE_DEGREES, RUN_REPORTS = 5.0, 4000
_REPORT = "report_id long, net string, us long, latitude double, longitude double, depth double, mag double"
_SEARCHED = ("report_id", "net", "us", "latitude", "longitude", "depth", "mag")


def distance_km(lat_a, lon_a, lat_b, lon_b) -> np.ndarray:
    """Haversine distances between points, as ``haversine_km`` has them."""
    a, b = np.radians(lat_a), np.radians(lat_b)
    h = np.sin((a - b) / 2) ** 2 + np.cos(a) * np.cos(b) * np.sin(np.radians(np.subtract(lon_a, lon_b)) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(h, 1.0)))


def nearest(
    us: np.ndarray, lat: np.ndarray, lon: np.ndarray, there: dict[str, np.ndarray], max_us: int, max_km: float
) -> np.ndarray:
    """For each point the row of its nearest one in ``there``, or -1.

    ``there`` holds ``us``, ``latitude``, ``longitude`` and ``report_id`` of one network,
    in order of time. Every step looks at one more report for each point still searching:
    the next one back or ahead, whichever is nearer in time. A point that has found one
    goes on only while further ones are as near in time.
    """
    n = len(there["us"])
    back = np.searchsorted(there["us"], us) - 1
    ahead = back + 1
    found = np.full(len(us), -1)
    found_us, found_km, found_id = np.full(len(us), max_us), np.full(len(us), np.inf), np.full(len(us), np.iinfo(np.int64).max)
    active = np.arange(len(us))
    never = np.int64(max_us) + 1
    while len(active):
        b, a = back[active], ahead[active]
        before = np.where(b >= 0, us[active] - there["us"][np.maximum(b, 0)], never)
        after = np.where(a < n, there["us"][np.minimum(a, n - 1)] - us[active], never)
        apart = np.minimum(before, after)
        going = apart <= found_us[active]
        active, apart, is_back = active[going], apart[going], (before <= after)[going]
        row = np.where(is_back, b[going], a[going])
        back[active] -= is_back
        ahead[active] += ~is_back
        # To a micrometre, so that equal distances are equal wherever on the globe.
        km = np.round(distance_km(lat[active], lon[active], there["latitude"][row], there["longitude"][row]), 9)
        id_ = there["report_id"][row]
        better = (km <= max_km) & ((km < found_km[active]) | ((km == found_km[active]) & (id_ < found_id[active])))
        who = active[better]
        found[who], found_us[who], found_km[who], found_id[who] = row[better], apart[better], km[better], id_[better]
    return found


def _tiles(lat: Column, lon: Column, reach_km: float) -> Column:
    """The tiles that a point's reach touches, its own first."""
    rows, columns = int(180 / TILE_DEGREES), int(360 / TILE_DEGREES)

    def band(degrees: Column) -> Column:
        return F.floor(degrees / TILE_DEGREES).cast("int")

    d_lat = F.lit(reach_km / KM_PER_DEGREE)
    widest = F.cos(F.radians(F.least(F.abs(lat) + d_lat, F.lit(90.0))))
    sine = F.sin(F.lit(reach_km / (2 * EARTH_RADIUS_KM))) / widest
    # Near a pole the reach covers all longitudes.
    d_lon = F.when((widest > 1e-12) & (sine < 1), F.degrees(2 * F.asin(sine))).otherwise(180.0)
    top = F.least(band(lat + 90), F.lit(rows - 1))
    own = top * columns + F.pmod(band(lon + 180), F.lit(columns))
    lats = F.sequence(F.greatest(band(lat - d_lat + 90), F.lit(0)), F.least(band(lat + d_lat + 90), F.lit(rows - 1)))
    first = band(lon - d_lon + 180)
    lons = F.sequence(first, F.least(band(lon + d_lon + 180), first + columns - 1))
    touched = F.flatten(F.transform(lats, lambda y: F.transform(lons, lambda x: y * columns + F.pmod(x, F.lit(columns)))))
    return F.array_distinct(F.concat(F.array(own), touched))


def located(reports: DataFrame) -> DataFrame:
    """Reports that have a position, with their time in microseconds as ``us``."""
    return reports.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).withColumn("us", F.unix_micros("origin_time"))


def nearest_of_other_networks(reports: DataFrame, max_seconds: float, max_km: float) -> DataFrame:
    """Each located report with its nearest one of every other network in reach: its columns and ``other``."""
    max_us = int(round(max_seconds * 1e6))
    step = max(max_us, 1)
    cells = (
        located(reports).select(*_SEARCHED, F.posexplode(_tiles(F.col("latitude"), F.col("longitude"), max_km)).alias("k", "tile"))
        .withColumn("home", F.col("k") == 0).drop("k").withColumn("bucket", F.floor(F.col("us") / step))
    )
    # At most one row per tile and bucket of time: the run it is in, and those of its neighbours in time.
    in_time = Window.partitionBy("tile").orderBy("bucket")
    counts = cells.groupBy("tile", "bucket").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("run", F.floor((F.sum("n").over(in_time) - F.col("n")) / RUN_REPORTS))

    def neighbour(shift: int) -> Column:
        return F.when(F.lag("bucket", shift).over(in_time) == F.col("bucket") - shift, F.lag("run", shift).over(in_time))

    runs = counts.select("tile", "bucket", F.col("run").alias("own_run"), F.array_distinct(F.array_compact(F.array("run", neighbour(1), neighbour(-1)))).alias("runs"))
    dealt = cells.join(runs, ["tile", "bucket"]).select("*", F.explode("runs").alias("run"))
    dealt = dealt.select("tile", "run", *_SEARCHED, (F.col("home") & (F.col("run") == F.col("own_run"))).alias("asks"))

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by([("us", "ascending"), ("report_id", "ascending")])
        c = {name: group[name].to_numpy() for name in ("report_id", "us", "latitude", "longitude")}
        nets = group["net"].to_numpy()
        asks, rows, others = group["asks"].to_numpy(), [], []
        for net in np.unique(nets):
            there = {name: v[nets == net] for name, v in c.items()}
            who = np.flatnonzero(asks & (nets != net))
            at = nearest(c["us"][who], c["latitude"][who], c["longitude"][who], there, max_us, max_km)
            rows.append(who[at >= 0])
            others.append(there["report_id"][at[at >= 0]])
        chosen = group.select(list(_SEARCHED)).take(np.concatenate(rows))
        return chosen.append_column("other", pa.array(np.concatenate(others), pa.int64()))

    return dealt.groupBy("tile", "run").applyInArrow(run, _REPORT + ", other long")


def network_matches(reports: DataFrame, max_seconds: float = 60.0, max_km: float = 20.0) -> DataFrame:
    """Pairs of reports of different networks that are each other's nearest, with the origin they agree on.

    Reports without a position match nothing. One row per pair, ``report_a`` below
    ``report_b``: ``net_a``, ``net_b``, ``seconds_apart``, ``distance_km``; the time and the
    great-circle point halfway between both; the mean of the known depths; ``mag_spread``,
    NULL if either magnitude is.
    """
    chosen = nearest_of_other_networks(reports, max_seconds, max_km)
    report = F.struct(*_SEARCHED)
    pairs = chosen.groupBy(F.least("report_id", "other").alias("report_a"), F.greatest("report_id", "other").alias("report_b")).agg(
        F.count(F.lit(1)).alias("n"), F.min(report).alias("a"), F.max(report).alias("b")
    ).where("n = 2")
    lat_a, lon_a, lat_b, lon_b = (F.radians(F.col(c)) for c in ("a.latitude", "a.longitude", "b.latitude", "b.longitude"))
    x = F.cos(lat_a) * F.cos(lon_a) + F.cos(lat_b) * F.cos(lon_b)
    y = F.cos(lat_a) * F.sin(lon_a) + F.cos(lat_b) * F.sin(lon_b)
    z = F.sin(lat_a) + F.sin(lat_b)
    known = F.array_compact(F.array("a.depth", "b.depth"))
    return pairs.select(
        "report_a", "report_b", F.col("a.net").alias("net_a"), F.col("b.net").alias("net_b"),
        (F.abs(F.col("a.us") - F.col("b.us")) / F.lit(1e6)).alias("seconds_apart"),
        haversine_km(F.col("a.latitude"), F.col("a.longitude"), F.col("b.latitude"), F.col("b.longitude")).alias("distance_km"),
        F.timestamp_micros(F.col("a.us") + F.floor((F.col("b.us") - F.col("a.us")) / 2)).alias("origin_time"),
        F.degrees(F.atan2(z, F.sqrt(x * x + y * y))).alias("latitude"),
        F.degrees(F.atan2(y, x)).alias("longitude"),
        F.when(F.size(known) > 0, F.aggregate(known, F.lit(0.0), lambda s, d: s + d) / F.size(known)).alias("depth"),
        F.abs(F.col("a.mag") - F.col("b.mag")).alias("mag_spread"),
    )


def with_event(reports: DataFrame, matches: DataFrame) -> DataFrame:
    """``reports`` with ``event_id``: the smallest id among the reports that matches connect with one, itself included."""
    groups = connected_components(matches.select(F.col("report_a").alias("src"), F.col("report_b").alias("dst")))
    return reports.join(groups, F.col("report_id") == F.col("vertex"), "left").select(
        *reports.columns, F.coalesce("component", "report_id").alias("event_id")
    )


def unified_catalogue(reports: DataFrame, matches: DataFrame) -> DataFrame:
    """One row per physical event: the reports that matches connect, and the solution preferred among them.

    ``event_id`` is the smallest report id. The preferred report has the smallest
    ``horizontal_error`` (NULL last), then the smallest id; its values are given as stored.
    A report that matches nothing is an event of its own.
    """
    solution = ("report_id", "origin_time", "latitude", "longitude", "depth", "mag", "mag_type")
    rank = F.struct(F.col("horizontal_error").isNull().alias("unknown"), "horizontal_error", *solution)
    found = with_event(reports, matches).groupBy("event_id").agg(
        F.count(F.lit(1)).alias("n_reports"), F.countDistinct("net").alias("n_nets"), F.min(rank).alias("best")
    )
    return found.select("event_id", "n_reports", "n_nets", F.col("best.report_id").alias("preferred_id"), *[f"best.{c}" for c in solution[1:]])
