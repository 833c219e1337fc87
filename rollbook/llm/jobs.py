"""Corpus jobs of ``(spark, root)``: read the tables under ``root`` and run one operator on all of them."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.lineage import work_folder
from rollbook.llm import (
    alignment,
    decontamination,
    fingerprints,
    importance_resampling,
    line_dedup,
    near_dedup,
    packing,
    resharding,
    secret_scan,
    source_mixing,
    substring_dedup,
    token_counts,
    toxicity,
)
from rollbook.sources.tables import table_path


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def _tokenizer(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds secrets, with counts per base kind."""
    return secret_scan.secret_digest(secret_scan.scan_secrets(_read(spark, root, "documents")))


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 1,024 tokens."""
    return token_counts.count_tokens(_read(spark, root, "documents"), _tokenizer(tokenizer_dir, "byte_bpe_50k.json"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Each benchmark item that a document contains."""
    return decontamination.find_benchmark_items(_read(spark, root, "documents"), _read(spark, root, "benchmark"))


def shard_of_source(shards: int = 8) -> Column:
    """The shard that holds a source where documents are stored by source."""
    return F.pmod(F.crc32(F.coalesce("source", F.lit("")).cast("binary")), F.lit(shards))


def random_shard(shards: int = 8) -> Column:
    """The shard that holds a document where documents are stored in no order."""
    return F.pmod(F.xxhash64(F.lit("shard"), "doc_id", "text"), F.lit(shards))


def even_shards(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """Documents stored by source, moved into shards of equal size; read back from the files written."""
    stored = resharding.reshard(_read(spark, root, "documents").select("doc_id", "text", "source"), shard_of_source(shards), shards, work_folder(spark, "shards"))
    return stored.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """What a mix with weights 1, 2, 3 by source takes of each document."""
    mixed = source_mixing.mix_sources(_read(spark, root, "documents").select("doc_id", "text", "source"))
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda n, d: n + d.words)
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "draws")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_dedup.near_duplicates(_read(spark, root, "documents"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept from training: a fifth of all ids."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels that aren't held out."""
    docs = _read(spark, root, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, _read(spark, root, "labels").where(~held_out()))
    scored = toxicity.with_toxicity(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they are."""
    return fingerprints.fingerprint_edits(_read(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document are repeated passages, and a hash of the rest."""
    cleaned = substring_dedup.remove_repeated_passages(_read(spark, root, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Which lines of each document repeat, exactly or nearly, a line that is kept elsewhere."""
    return line_dedup.repeated_lines(_read(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in sequences of 4,096 tokens."""
    pieces = packing.pack_documents(_read(spark, root, "documents"), _tokenizer(tokenizer_dir, "word_bpe_49k.json"), work_folder(spark, "tokens"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def aligned_tokenizers(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer align in each document."""
    paths = [_tokenizer(tokenizer_dir, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = alignment.align_tokens(_read(spark, root, "documents"), *paths)
    digest = F.when(F.col("n_groups") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return alignment.count_links(aligned.withColumn("groups_sha256", digest).drop("groups"), work_folder(spark, "links"))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark's words."""
    return importance_resampling.resample(_read(spark, root, "documents"), _read(spark, root, "benchmark"), longest=1)
