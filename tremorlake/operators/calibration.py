"""One common magnitude scale for all networks, from the events that they share.

A scale is a network with a magnitude type. Each gets a correction, and all are found
together: corrected values of one event should differ as little as possible, by the sum
of squares. The sums that this needs are added up over the events where they lie. What
is left is one equation for each scale, and there are only as many of these as networks
and magnitude types, however many events are reported.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.operators.graph import connected_components
from tremorlake.session import stored


def scale_values(reports: DataFrame) -> DataFrame:
    """(``event_id``, ``net``, ``mag_type``, ``mag``): an event's value on each scale, the mean of all its entries there.

    ``reports`` carry ``event_id``. Types are compared trimmed and in lower case; entries
    without a type or a magnitude are left out.
    """
    entries = reports.select("event_id", "net", F.explode("magnitudes").alias("m"))
    named = entries.select("event_id", "net", F.lower(F.trim("m.mag_type")).alias("mag_type"), "m.mag")
    return named.where((F.col("mag_type") != "") & F.col("mag").isNotNull() & ~F.isnan("mag")).groupBy("event_id", "net", "mag_type").agg(F.avg("mag").alias("mag"))


def scale_corrections(values: DataFrame) -> DataFrame:
    """The correction to add to each scale's values; ``values`` are as ``scale_values`` gives them.

    Scales with values for one event are linked, and those that links connect form a group,
    named after its first scale; its corrections sum to zero. Adds ``n_events`` with a value
    on the scale, and ``n_shared``: those of them with a value on another scale too.
    """
    value = F.struct(F.struct(F.concat_ws("/", "net", "mag_type").alias("name"), "net", "mag_type").alias("s"), "mag")
    events = values.groupBy("event_id").agg(F.array_sort(F.collect_list(value)).alias("v"), F.avg("mag").alias("mean"))
    # An event with k values adds 1/k to what each two of its scales have to do with each other.
    shared = F.transform("v", lambda a: F.transform("v", lambda b: F.struct(
        a["s"].alias("s"), b["s"].alias("t"), (F.lit(1.0) / F.size("v")).alias("weight"),
        F.when(a["s"] == b["s"], a["mag"] - F.col("mean")).alias("above"),
        ((a["s"] == b["s"]) & (F.size("v") > 1)).cast("int").alias("shares"),
    )))
    terms = stored(
        events.select(F.inline(F.flatten(shared))).groupBy("s", "t").agg(
            F.sum("weight").alias("weight"), F.sum("above").alias("above"), F.count(F.lit(1)).alias("n"), F.sum("shares").alias("n_shared")
        ),
        "scale-terms",
    )
    groups = connected_components(terms.select(F.col("s").alias("src"), F.col("t").alias("dst")))
    grouped = terms.join(groups, F.col("s") == F.col("vertex"), "left").select(
        F.coalesce("component.name", "s.name").alias("scale_group"), "s.net", "s.mag_type",
        *[F.concat_ws("\n", f"{side}.net", f"{side}.mag_type").alias(side) for side in ("s", "t")], "weight", "above", "n", "n_shared",
    )
    return grouped.groupBy("scale_group").applyInArrow(
        _solve, "net string, mag_type string, n_events long, n_shared long, scale_group string, correction double"
    )


def _solve(terms: pa.Table) -> pa.Table:
    """Corrections of one group of scales from its normal equations."""
    own = terms.filter(pc.equal(terms["s"], terms["t"]))
    names = own["s"].to_pylist()
    place = {name: i for i, name in enumerate(names)}
    rows, columns = ([place[x] for x in terms[side].to_pylist()] for side in ("s", "t"))
    n = own["n"].to_numpy().astype(float)
    equations = np.diag(n)
    np.subtract.at(equations, (rows, columns), terms["weight"].to_numpy())
    # The equations leave a common shift open; adding one number to all coefficients makes the corrections sum to zero.
    corrections = np.linalg.solve(equations + n.mean(), -own["above"].to_numpy())
    found = own.select(["net", "mag_type", "n", "n_shared", "scale_group"]).rename_columns(["net", "mag_type", "n_events", "n_shared", "scale_group"])
    return found.append_column("correction", pa.array(corrections, pa.float64()))


def common_magnitudes(values: DataFrame, corrections: DataFrame) -> DataFrame:
    """Each event's magnitude on the common scale: the mean of its corrected values, and how many there are."""
    corrected = values.join(corrections.select("net", "mag_type", "scale_group", "correction"), ["net", "mag_type"])
    return corrected.groupBy("event_id", "scale_group").agg(
        F.avg(F.col("mag") + F.col("correction")).alias("common_mag"), F.count(F.lit(1)).alias("n_values")
    )
