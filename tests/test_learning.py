"""Learned views: held-out accuracy of the type classifier, and zones covering every event."""

from __future__ import annotations

import json
import os

from tremorlake.operators import learning as L


def test_examples_are_made_once(spark, scratch, monkeypatch):
    short = L.type_pipeline()
    short.getStages()[-1].setMaxIter(2)
    monkeypatch.setattr(L, "type_pipeline", lambda seed: short)
    made = spark.sparkContext.accumulator(0)

    def counted(batches):
        for b in batches:
            made.add(b.num_rows)
            yield b

    numbers = ["lat", "lon", "depth", "mag", "hour", "solar_sin", "solar_cos", "solar", "weekday"]
    columns = ["id string", "label int", *[f"f_{n} double" for n in numbers], "mag_type string", "network string"]
    rows = [(f"e{i}", i % 2, *[float(i % (k + 2)) for k in range(9)], "ml", str(i % 3)) for i in range(300)]
    examples = spark.createDataFrame(rows, ", ".join(columns)).mapInArrow(counted, ", ".join(columns))
    _, scored, _ = L.train_type_classifier(examples, f"{scratch}/short-model")
    assert 0 < scored.count() < 300
    assert made.value == 300
