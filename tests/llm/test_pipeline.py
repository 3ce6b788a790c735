"""Every stage of the pipeline on small tables made up for the test: NULLs, empty texts, repeated rows, clashing names."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tremorlake.session import stored

# Names that operators give their own columns.
CLASHING = "word_chars n_lines n_removed copies _id _kept _text n_words kept tokens".split()
SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, " + ", ".join(f"`{c}` string" for c in CLASHING)


def _table(spark, texts):
    rows = [(i, t, [None, "a", "b"][i % 3], "en", len(t or ""), *[f"{c}-{i}" for c in CLASHING]) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[5:7], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    pick = random.Random(1)
    words = [f"{a}{b}" for a in "alder birch cedar elm fir".split() for b in range(60)]
    line = lambda n: " ".join(pick.choice(words) for _ in range(n))
    texts = [None, "", " \n", "too short"] + ["\n".join(line(30) for _ in range(4)) for _ in range(30)]
    texts += [texts[8], texts[9] + " more", texts[10] + "\n" + texts[11].split("\n")[0], line(5000)]
    return _table(spark, texts)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_columns_whatever_their_names(spark, docs, name, stage):
    got = stored(stage(spark, docs, ""), "test-stage")
    assert got.columns == docs.columns
    rows = got.collect()
    assert rows and all(r[c] == f"{c}-{r.doc_id}" for r in rows for c in CLASHING)
    assert stage(spark, docs.limit(0), "").count() == 0


def test_the_whole_pipeline(spark, docs, scratch):
    docs.write.mode("overwrite").parquet(f"{scratch}/corpus/documents.parquet")
    packed = corpus_pipeline.run(spark, f"{scratch}/corpus").collect()
    ids = {r.doc_id for r in packed}
    # Rejected texts and copies are gone, but for one text whose lines all repeat others: it stays, empty.
    assert ids and not ids & {0, 1, 2, 3, 35} and len(ids) > 20
    docs.limit(0).write.parquet(f"{scratch}/no-corpus/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/no-corpus").count() == 0


def test_unlabelled_documents_have_a_constant_score(spark, docs):
    from pyspark.sql import functions as F

    from tremorlake.llm import quality_model

    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality_model.fit(docs, labels, "quality", F.lit(True))
    assert {r.score for r in quality_model.scored(docs, model).collect()} == {0.5}
    assert quality_model.scored(docs.limit(0), model).count() == 0
