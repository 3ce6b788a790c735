"""From raw documents to packed training sequences, in stages that each write their result.

Every stage takes the documents that the stage before it kept, as Parquet, so a stage
that fails is run again from there. All but the last return documents with their columns,
whatever those are called. NULL and empty texts and NULL sources are documents like
others, rows that share an id are decided alike, and no documents give no documents.

A stage begins by discarding the working tables of the one before, so write a stage's
result before you call the next.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.llm import line_dedup, line_rules, mixing, packing, simhash
from tremorlake.llm.tokenizer import tokenizer_path
from tremorlake.session import discard, stored, tables_read, working_tables

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: Working tables that the last stage's result is read from.
_left: set[str] = set()


def _tidy(stage: Stage) -> Stage:
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        discard(spark, _left - tables_read(docs))
        before = working_tables()
        result = stage(spark, docs, tables_dir)
        _left.clear()
        _left.update(working_tables() - before)
        return result

    return run


def _apart(docs: DataFrame) -> DataFrame:
    """The columns that stages work on, and all but the text in one struct, where no name can clash with theirs."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    return docs.select(others.alias("_row"), "doc_id", "source", "text")


def _together(worked: DataFrame, columns: list[str]) -> DataFrame:
    """The documents' own columns again, with ``n_chars`` brought up to date with the text."""
    row = F.col("_row")
    known = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return worked.select(*[(known[c] if c in known else row.getField(c)).alias(c) for c in columns])


@_tidy
def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject poor documents, empty ones included, and take out lines that too many documents of a source share."""
    return _together(line_rules.judge(_apart(docs), clean=True).where("kept"), docs.columns)


@_tidy
def line_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out lines that nearly repeat an earlier one; a document may be left empty."""
    return _together(line_dedup.drop_repeated_lines(_apart(docs), threshold=0.8), docs.columns)


@_tidy
def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates; texts without words are one group."""
    groups = simhash.simhash_groups(docs.select("doc_id", "text"), shingle_words=4, max_bits=4)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_id"))
    held = docs.select(F.struct("*").alias("_row"), "doc_id")
    return held.join(first, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi").select("_row.*")


@_tidy
def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for: not at all, once or twice."""
    chosen = mixing.mix(docs.select("doc_id", "source", "text")).where("copies > 0")
    chosen = chosen.select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), "copies").distinct()
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
    taken = docs.select(F.struct("*").alias("_row"), "doc_id", "source").join(chosen, same)
    return taken.select("_row", F.explode(F.sequence(F.lit(1), "copies"))).select("_row.*")


@_tidy
def best_fit_packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place all documents in as few sequences of 2,048 tokens as possible."""
    pieces = packing.token_pieces(docs, tokenizer_path("word_bpe_49k.json"), capacity=2048)
    return packing.pack(pieces, capacity=2048)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_repeats),
    ("SimHash near-dedup", near_duplicates),
    ("source mix", source_mix),
    ("best-fit packing", best_fit_packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables; returns the packed sequences."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        before = tables_read(docs)
        docs = stored(stage(spark, docs, tables_dir), "corpus-" + name.lower().replace(" ", "-"))
        discard(spark, before)
    return docs
