"""Near-duplicate vectors by cross-polytope hashing, with verified candidates.

A vector is turned by fast pseudo-random rotations (sign flips and Hadamard transforms)
and hashed to the nearest of the unit vectors along the axes (Andoni et al., 2015).
Several rotations make one table's bucket, and several tables are kept. A vector also
enters the buckets that it only just missed (multiprobe), so few tables find nearly all
near pairs. Vectors in one bucket are compared exactly.

Equal vectors are one vector with a count. Pairs never leave the task that compares them:
it adds up how many neighbours each vector has, counting a pair only in the first bucket
that the two share, and links the groups that it finds. Crowded buckets are parted, and
each two parts are compared by a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremorlake.operators.graph import connected_components
from tremorlake.session import stored

TABLES, PROBES, SEED = 6, 4, 11
#: Vectors that a bucket should hold on average, and at most before it is parted.
PER_BUCKET, CROWDED = 8, 2048
ROWS_PER_TASK_GROUP = 20_000


def rotate(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Rotate rows by one sign flip and Hadamard transform per row of ``signs``."""
    for s in signs:
        x = x * s
        h = 1
        while h < x.shape[1]:
            y = x.reshape(len(x), -1, 2, h)
            x = np.stack([y[:, :, 0] + y[:, :, 1], y[:, :, 0] - y[:, :, 1]], axis=2).reshape(len(x), -1)
            h *= 2
        x = x / np.sqrt(x.shape[1])
    return x


def rotations_for(n: int, dims: int) -> int:
    """Rotations per bucket, so that ``n`` vectors spread over enough buckets."""
    sides = 2 * _padded(dims)
    wanted = int(np.ceil(np.log(max(2.0, n / PER_BUCKET)) / np.log(sides)))
    return max(1, min(wanted, int(40 / np.log2(sides))))


def _padded(dims: int) -> int:
    return 1 << max(1, int(dims - 1).bit_length())


def buckets(x: np.ndarray, rotations: int, tables: int = TABLES, probes: int = PROBES) -> np.ndarray:
    """The buckets of unit vectors of one length: ``probes`` for each table, ascending by table."""
    n, dims = x.shape
    size = _padded(dims)
    x = np.pad(x, ((0, 0), (0, size - dims)))
    random, near = np.random.default_rng([SEED, dims]), min(3, size)
    found = []
    for table in range(tables):
        key = np.full((n, 1), (dims * tables + table), np.int64)
        loss = np.zeros((n, 1))
        for _ in range(rotations):
            z = rotate(x, random.choice([-1.0, 1.0], (3, size)))
            top = np.argpartition(-np.abs(z), near - 1, axis=1)[:, :near]
            height = np.take_along_axis(z, top, 1)
            side = 2 * top + (height < 0)
            miss = np.abs(z).max(1, keepdims=True) - np.abs(height)
            key = (key[:, :, None] * (2 * size) + side[:, None, :]).reshape(n, -1)
            loss = (loss[:, :, None] + miss[:, None, :] ** 2).reshape(n, -1)
        best = np.argsort(loss, axis=1, kind="stable")[:, :probes]
        kept = np.take_along_axis(key, best, 1)
        found.append(np.pad(kept, ((0, 0), (0, probes - kept.shape[1])), mode="edge"))
    return np.concatenate(found, axis=1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def _compare(ids, weight, x, keys, part, bucket, p, q, least) -> tuple[np.ndarray, np.ndarray]:
    """Neighbours that each vector of a bucket has here, and the lowest id of its group."""
    count, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    left, right = np.flatnonzero(part == p), np.flatnonzero(part == q)
    firsts, seconds = [], []
    for at in range(0, len(left), 512):
        i, j = np.nonzero(x[left[at : at + 512]] @ x[right].T >= least)
        i, j = left[at + i], right[j]
        once = i < j if p == q else np.full(len(i), True)
        firsts.append(i[once])
        seconds.append(j[once])
    i, j = np.concatenate(firsts), np.concatenate(seconds)
    for at in range(0, len(i), 1 << 15):
        a, b = i[at : at + (1 << 15)], j[at : at + (1 << 15)]
        ka, kb = keys[a].reshape(len(a), TABLES, PROBES, 1), keys[b].reshape(len(b), TABLES, 1, PROBES)
        first = np.where(ka == kb, ka, np.iinfo(np.int64).max).reshape(len(a), -1).min(axis=1) == bucket
        np.add.at(count, a[first], weight[b[first]])
        np.add.at(count, b[first], weight[a[first]])
    # ids ascend, so the lowest position of a group is its lowest id
    while len(i):
        low = np.minimum(root[i], root[j])
        before = root.copy()
        np.minimum.at(root, i, low)
        np.minimum.at(root, j, low)
        root = root[root]
        if (root == before).all():
            break
    return count, ids[root]


def near_vectors(vectors: DataFrame, least: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Vectors with a cosine of ``least`` or more, as groups.

    Returns (``id_col``, ``n_links``, ``component_id``), one row per input row: how many
    other vectors are that near, and the lowest id reachable over such links. Cosines are
    taken in double precision. Vectors that are NULL, empty or zero, or have NULL or
    non-finite components, are near to nothing; so are vectors of different length. Other
    columns are not read.
    """
    v = F.col("v")
    bad = F.exists(v, lambda e: e.isNull() | F.isnan(e) | (F.abs(e) == float("inf")))
    usable = F.coalesce(~bad & F.exists(v, lambda e: e != 0), F.lit(False))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v")).withColumn("usable", usable)
    distinct = stored(rows.where("usable").groupBy("v").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n")), "vectors-distinct")
    size = distinct.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("v")).alias("dims")).first()
    rotations = rotations_for(size["n"], size["dims"] or 1)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lists = b.column("v")
            lengths = lists.value_lengths().to_numpy()
            keys = np.empty((len(lengths), TABLES * PROBES), np.int64)
            for dims in np.unique(lengths):
                at = np.flatnonzero(lengths == dims)
                x = lists.take(pa.array(at)).flatten().to_numpy().astype(float).reshape(-1, dims)
                keys[at] = buckets(_unit(x), rotations)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(list(keys), pa.list_(pa.int64()))], [*b.schema.names, "keys"])

    coded = stored(distinct.mapInArrow(hashed, T.StructType([*distinct.schema.fields, T.StructField("keys", T.ArrayType(T.LongType()))])), "vectors-coded")
    dealt = coded.select("id", "n", "v", "keys", F.explode(F.array_distinct("keys")).alias("bucket"))
    crowded = stored(
        dealt.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / CROWDED).cast("int").alias("parts")).where("parts > 1"), "vectors-crowded"
    )
    parts = F.coalesce("parts", F.lit(1))
    other = F.explode(F.sequence(F.lit(0), parts - 1)).alias("other")
    groups = max(2 * int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), size["n"] * TABLES * PROBES // ROWS_PER_TASK_GROUP)
    tasks = (
        dealt.join(crowded, "bucket", "left")
        .select("id", "n", "v", "keys", "bucket", F.pmod(F.xxhash64("id"), parts).cast("int").alias("part"), other)
        .select("id", "n", "v", "keys", "bucket", "part", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"))
        .withColumn("task", F.pmod(F.xxhash64("bucket", "p", "q"), F.lit(groups)))
    )

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by([(c, "ascending") for c in ("bucket", "p", "q", "id")])
        ids, weight, bucket, part, p, q = (group[c].to_numpy() for c in ("id", "n", "bucket", "part", "p", "q"))
        change = (bucket[1:] != bucket[:-1]) | (p[1:] != p[:-1]) | (q[1:] != q[:-1])
        bounds = np.r_[0, np.flatnonzero(change) + 1, len(ids)]
        lists = group["v"].combine_chunks()
        keys = group["keys"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        out = []
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a < 2:
                continue
            x = _unit(lists[a:b].flatten().to_numpy().astype(float).reshape(b - a, -1))
            count, root = _compare(ids[a:b], weight[a:b], x, keys[a:b], part[a:b], bucket[a], p[a], q[a], least)
            linked = (count > 0) | (root != ids[a:b])
            out.append(np.stack([ids[a:b][linked], count[linked], root[linked]]))
        found = np.concatenate(out, axis=1) if out else np.empty((3, 0), np.int64)
        return pa.table({"id": found[0], "links": found[1], "root": found[2]})

    found = stored(tasks.groupBy("task").applyInArrow(run, "id long, links long, root long"), "vectors-found")
    components = connected_components(found.select(F.col("id").alias("src"), F.col("root").alias("dst")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = stored(
        distinct.join(links, "id", "left").join(components.withColumnRenamed("vertex", "id"), "id", "left").select(
            F.col("v").alias("_v"), (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"),
        ),
        "vectors-components",
    )
    joined = rows.withColumn("v", F.when(F.col("usable"), v)).join(named, v == F.col("_v"), "left")
    return joined.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
