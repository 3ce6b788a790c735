"""The facts as a star schema for dashboards: dimension tables with lasting keys, and facts that refer to them.

Each dimension lists the distinct values of one fact column, NULL among them. A value
keeps its key for good; later loads only add members. New members are written before the
facts that need them, so a load that is stopped and run again finds them there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremorlake.functions.place import region_key
from tremorlake.operators.marts import calendar
from tremorlake.operators.order import numbered
from tremorlake.operators.tables import read_table, replace_partitions
from tremorlake.session import stored

#: Dimension -> the column whose values it lists; regions are read from the place text.
DIMENSIONS = {"network": "net", "region": "region_key", "event_type": "type", "mag_type": "mag_type", "status": "status"}
MEASURES = ("time", "id", "latitude", "longitude", "depth", "mag")
MEMBER_SCHEMA = T.StructType([T.StructField("member_key", T.LongType()), T.StructField("member", T.StringType())])
DATE_SCHEMA = T.StructType([T.StructField("date", T.DateType())] + [T.StructField(c, T.IntegerType()) for c in ("year", "quarter", "month", "iso_week", "weekday")])


def members(spark: SparkSession, root: str) -> DataFrame:
    """All dimensions in one: ``dimension``, ``member_key``, ``member``."""
    found = [read_table(spark, f"{root}/dim_{name}", MEMBER_SCHEMA).select(F.lit(name).alias("dimension"), "*") for name in DIMENSIONS]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _star_schema(facts: DataFrame) -> T.StructType:
    keys = [T.StructField(f"{name}_key", T.LongType()) for name in DIMENSIONS]
    return T.StructType([*keys, *[facts.schema[c] for c in ("ds", *MEASURES)]])


def _add_members(spark: SparkSession, root: str, rows: DataFrame) -> None:
    """Give the values that dimensions don't list yet the keys after the last one."""
    each = F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(column).alias("member")) for name, column in DIMENSIONS.items()])
    there = members(spark, root)
    a, b = rows.select(F.inline(each)).distinct().alias("a"), there.alias("b")
    same = (F.col("a.dimension") == F.col("b.dimension")) & F.col("a.member").eqNullSafe(F.col("b.member"))
    new = numbered(a.join(b, same, "left_anti"), "dimension", ["member"])
    last = there.groupBy("dimension").agg(F.max("member_key").alias("last"))
    new = stored(new.join(last, "dimension", "left").withColumn("member_key", F.coalesce("last", F.lit(0)) + F.col("number")), "star-members")
    for name in DIMENSIONS:
        new.where(F.col("dimension") == name).select(*MEMBER_SCHEMA.names).coalesce(1).write.mode("append").parquet(f"{root}/dim_{name}")


def _add_dates(spark: SparkSession, root: str, rows: DataFrame) -> None:
    """Extend the date dimension, without gaps, to all event dates."""
    path, day = f"{root}/dim_date", F.col("date")
    there = read_table(spark, path, DATE_SCHEMA)
    ends = rows.select(F.col("time").alias("date")).unionByName(there.select("date")).agg(F.min("date").alias("a"), F.max("date").alias("b")).first()
    if ends["a"] is None:
        return
    missing = calendar(spark, ends["a"], ends["b"], "date").join(there, "date", "left_anti").select(
        "date", F.year(day).alias("year"), F.quarter(day).alias("quarter"), F.month(day).alias("month"),
        F.weekofyear(day).alias("iso_week"), (F.weekday(day) + 1).alias("weekday"),
    )
    stored(missing, "star-dates").coalesce(1).write.mode("append").parquet(path)


def load_star(spark: SparkSession, root: str, facts: DataFrame) -> None:
    """Bring the load days in ``facts`` into the star schema under ``root``, replacing what it has of them.

    Fails, and leaves the star table as it was, if a fact finds no member in a dimension.
    """
    places = facts.select("place").distinct().select(F.col("place").alias("_place"), region_key(F.col("place")).alias("region_key"))
    columns = [c for c in DIMENSIONS.values() if c != "region_key"]
    rows = facts.join(places, F.col("place").eqNullSafe(F.col("_place"))).select("ds", *MEASURES, "region_key", *columns)
    rows = stored(rows, "star-rows")
    _add_members(spark, root, rows)
    _add_dates(spark, root, rows)
    star = rows
    for name, column in DIMENSIONS.items():
        known = read_table(spark, f"{root}/dim_{name}", MEMBER_SCHEMA).toDF(f"_{name}", f"_{name}_member")
        star = star.join(known, F.col(column).eqNullSafe(F.col(f"_{name}_member")), "left")
    lost = {name: F.raise_error(F.lit(f"a fact has no member in dimension {name}")).cast("long") for name in DIMENSIONS}
    star = star.select(*[F.coalesce(f"_{name}", lost[name]).alias(f"{name}_key") for name in DIMENSIONS], "ds", *MEASURES)
    days = [r["ds"] for r in rows.select("ds").distinct().collect()]  # bounded by the calendar
    if days:
        replace_partitions(spark, star, f"{root}/star_facts", ("ds",), days)


def member_counts(spark: SparkSession, root: str, facts: DataFrame) -> DataFrame:
    """Every member of every dimension with the number of star rows that refer to it; ``facts`` give the column types."""
    star = read_table(spark, f"{root}/star_facts", _star_schema(facts))
    each = F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(f"{name}_key").alias("member_key")) for name in DIMENSIONS])
    counts = star.select(F.inline(each)).groupBy("dimension", "member_key").agg(F.count(F.lit(1)).alias("n"))
    return members(spark, root).join(counts, ["dimension", "member_key"], "left").select(
        "dimension", "member", "member_key", F.coalesce("n", F.lit(0)).cast("long").alias("n_facts")
    )
