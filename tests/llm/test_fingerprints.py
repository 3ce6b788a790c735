"""Fingerprints against the true similarity of weighted sets, and edited texts against a plain loop."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest

from tremorlake.llm import fingerprints

SCHEMA = "doc_id long, text string, part long, guest boolean, id long"


def _expected(rows):
    rows = sorted(((i, t or "") for i, t, *_ in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode()))
    out = []
    for k, (i, text) in enumerate(rows):
        following = rows[(k + 1) % len(rows)][1]
        cut = len(text) // 4
        edited = text[: len(text) - cut] + following[:cut]
        own, after, next_ = map(fingerprints.fingerprint, (text, edited, following))
        out.append((
            i, len(text), sha256(edited.encode()).hexdigest(), fingerprints.written(own), fingerprints.written(after),
            fingerprints.likeness(own, after), fingerprints.likeness(own, next_),
        ))
    return sorted(out, key=str)


@pytest.mark.parametrize("n", [1, 2, 120])
def test_edited_texts_match_a_plain_loop(spark, n):
    pick = random.Random(2)
    words = ["alder", "Birch", "é", "日本", "elm\n", "\tfir"]
    rows = [(7 * i - 90, " ".join(pick.choice(words) for _ in range(pick.choice([0, 1, 4, 30, 300]))), 1, True, 2) for i in range(n)]
    if n > 2:
        rows += [(None, "no id", 1, True, 2), (5000, None, 1, True, 2), (5001, "oak " * 20000, 1, True, 2), rows[50], (rows[60][0], "other", 1, True, 2)]
    got = fingerprints.with_edits(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert sorted(map(tuple, got), key=str) == _expected(rows)


def test_no_documents_give_no_fingerprints(spark):
    assert fingerprints.with_edits(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("members, heaviest", [(40, 1), (40, 9), (3000, 1), (3000, 30)])
def test_equal_samples_estimate_the_generalised_jaccard_similarity(members, heaviest):
    pick, errors = np.random.default_rng(members + heaviest), []
    for _ in range(60):
        keys = np.unique(pick.integers(1, 1 << 63, members).astype(np.uint64))
        a, b = pick.integers(0, heaviest + 1, (2, len(keys)))
        b = np.where(pick.random(len(keys)) < 0.6, a, b)
        truth = np.minimum(a, b).sum() / np.maximum(a, b).sum()
        made = [fingerprints.samples(keys[w > 0], w[w > 0]) for w in (a, b)]
        errors.append(fingerprints.likeness(*made) - truth)
    assert abs(np.mean(errors)) < 0.03  # 60 x 64 samples: a standard error of 0.008
    assert np.std(errors) < 0.1


def test_texts_without_words_are_alike_and_unlike_others():
    empty, other = fingerprints.fingerprint(None), fingerprints.fingerprint("one two")
    assert fingerprints.likeness(empty, fingerprints.fingerprint(" \n")) == 1
    assert fingerprints.likeness(empty, other) == 0
