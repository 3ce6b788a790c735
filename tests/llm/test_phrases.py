"""Collocations against counting every phrase of every text in a plain loop."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tremorlake.llm import phrases

SCHEMA = "doc_id long, text string, lang string, n long, phrase string"


def _expected(rows, support, top=2000):
    f, n = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lowered):
            w = [x for x in re.split(r"[ \t]+", piece) if x]
            n[lang] += len(w)
            f.update((lang, *w[i : i + k]) for k in range(1, 6) for i in range(len(w) - k + 1))
    frequent = {p: a for p, a in f.items() if len(p) > 2 and a >= support}
    within = Counter()
    for (lang, *w), a in frequent.items():
        for k in range(2, len(w)):
            for i in range(len(w) - k + 1):
                within[lang, *w[i : i + k]] = max(within[lang, *w[i : i + k]], a)
    found = []
    for p, a in frequent.items():
        lang, *w = p
        if within[p] >= a:
            continue
        cuts = [(f[lang, *w[:k]], f[lang, *w[k:]], k) for k in range(1, len(w))]
        score, _, l, r = min((1000 * a * n[lang] // (l * r), k, l, r) for l, r, k in cuts)
        found.append((lang, -score, -a, " ".join(w).encode(), l, r, n[lang]))
    out, seen = [], Counter()
    for lang, score, a, phrase, l, r, total in sorted(found):
        seen[lang] += 1
        if seen[lang] <= top:
            out.append((lang, seen[lang], phrase.decode(), -a, l, r, total, -score))
    return out


def _rows():
    pick = random.Random(6)
    words = ["oak", "Oak", "elm", "élan", "É", "\x00", "a\x1cb", "'s", "fir-tree", "of", "the", "the"]
    rows = []
    for i in range(400):
        text = "".join(pick.choice(words) + pick.choice([" ", " ", "  ", "\t", ". ", ",", "\n", "\r\n"]) for _ in range(pick.randint(0, 60)))
        rows.append((i, text + " bank of the river" * (i % 3), ["en", "de", None, "und", ""][i % 5], 1, "x"))
    return rows + [(900, None, "en", 1, "x"), (901, "", "en", 1, "x"), (902, "of the " * 3000, "en", 1, "x"), rows[0]]


@pytest.mark.parametrize("support, partitions", [(100, 1), (25, 11), (1, 3)])
def test_collocations_match_a_plain_count(spark, support, partitions):
    docs = spark.createDataFrame(_rows(), SCHEMA).repartition(partitions)
    got = phrases.collocations(docs, support=support).collect()
    assert sorted(map(tuple, got)) == _expected(_rows(), support)
    assert len(got) > 5


def test_documents_of_the_tables_match_a_plain_count(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    got = phrases.collocations(docs, support=20, top=50).collect()
    assert sorted(map(tuple, got)) == _expected([(r.doc_id, r.text, r.lang) for r in docs.collect()], 20, 50)


def test_no_documents_give_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_full_bit_sets_lose_no_phrase():
    keys = np.random.default_rng(1).integers(1, 1 << 63, 5000).astype(np.uint64)
    words = np.zeros(64, np.uint64)
    for shift in (0, 32):
        bit = keys >> np.uint64(shift) & np.uint64(64 * 64 - 1)
        np.bitwise_or.at(words, (bit >> np.uint64(6)).astype(int), np.uint64(1) << (bit & np.uint64(63)))
    assert phrases.Bits(words).has(keys).all()


def test_a_task_works_on_few_words_at_a_time():
    sizes = [200 * (rows.stop - rows.start) for rows in phrases._in_parts([200] * 10_000)]
    assert sum(sizes) == 2_000_000 and max(sizes) <= 300_000
