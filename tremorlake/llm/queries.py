"""Jobs over the snapshot tables that apply the operators of this package with their usual settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.llm import (
    fingerprints, line_dedup, line_rules, manifest, mixing, packing, phrases, quality_model, secrets, shards, simhash, token_counts,
    vectors,
)
from tremorlake.llm.tokenizer import tokenizer_path


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the group of documents that it nearly repeats."""
    groups = simhash.simhash_groups(_documents(spark, tables_dir), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def token_counts_report(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of 1,024 tokens."""
    path = tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    counts = token_counts.token_counts(_documents(spark, tables_dir), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a mix of all sources by weight takes from every document."""
    chosen = mixing.mix(_documents(spark, tables_dir), weights=(3.0, 1.0, 2.0), share=1.5, most=2.0)
    return chosen.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as pieces of training sequences of 2,048 tokens."""
    path = tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    return packing.pack(packing.token_pieces(_documents(spark, tables_dir), path, capacity=2048), capacity=2048)


def lines_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the lines that nearly repeat an earlier line of the corpus."""
    clean = line_dedup.drop_repeated_lines(_documents(spark, tables_dir).select("doc_id", "text"), threshold=0.8)
    return clean.select("doc_id", "n_lines", "n_removed", "text")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document and whether it passes the quality rules, lines shared across its source included."""
    judged = line_rules.judge(_documents(spark, tables_dir).select("doc_id", "source", "text"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def byte_balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in eight contiguous shards of equal bytes."""
    placed = shards.contiguous_shards(_documents(spark, tables_dir), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its number of near neighbours, its group, and whether it stays when one of each group does."""
    groups = vectors.near_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), least=0.95)
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality by a model that learns from four fifths of the labels; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = _documents(spark, tables_dir)
    model = quality_model.fit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"), "quality", ~held_out)
    return quality_model.scored(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def secrets_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets: numbers by pattern, a digest of the patterns' spans, and all spans."""
    found = secrets.secret_spans(_documents(spark, tables_dir))
    spans = F.col("spans")

    def told(which) -> Column:
        return F.array_join(F.transform(which, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = told(F.filter(spans, lambda s: s["kind"].isin(*secrets.BASE_KINDS)))
    return found.select("doc_id", *map(number, secrets.BASE_KINDS), F.sha2(base, 256).alias("base_sha256"), told(spans).alias("spans"))


def fingerprints_under_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, and how near it stays when the next document overwrites the text's last quarter."""
    return fingerprints.with_edits(_documents(spark, tables_dir), share=4)


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2,000 most telling phrases of two to five words that come 100 times or more."""
    return phrases.collocations(_documents(spark, tables_dir), support=100, most_words=5, top=2000)


def tampering_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A Merkle tree over all documents, and whether each still proves the root after a seventh of them are tampered with."""
    hit = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    found = manifest.tampered(
        _documents(spark, tables_dir), ["doc_id", "source", "lang", "n_chars", "text"], {"n_chars": F.col("n_chars") + 1}, hit
    )
    same = (F.col("folded_root") == F.col("root")).alias("verified")
    return found.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", same)
