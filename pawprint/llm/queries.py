"""Corpus jobs over the tables ``documents``, ``labels``, ``benchmark`` and ``embeddings``.

Each takes the session and the folder holding one Parquet table per name.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pawprint.llm import decontamination, integer_clusters, language_id, lm_scoring, mixing, nearest_neighbours
from pawprint.llm import sharding, simhash, token_alignment, token_files, toxicity, vector_groups
from pawprint.sources.store import new_run_dir

TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def fold_of(key: str, folds: int) -> Column:
    """A stable fold number of a record, from the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents over eight equal shards by rendezvous hashing of ``doc_id``.

    ``grown_shard`` is the shard with a ninth added: the same, or the new one.
    """
    raw = F.coalesce("text", F.lit("")).cast("binary")
    docs = _table(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(raw) + 1).cast("long").alias("size"), F.crc32(raw).alias("text_crc32")
    )
    placed = sharding.shard_rows(docs, "doc_id", [1.0] * 8)
    grown = sharding.rendezvous_shard("doc_id", [1.0] * 9)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", grown.alias("grown_shard"))


def group_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-copy group of every document, with its fingerprint in hexadecimal."""
    groups = simhash.near_duplicates(_table(spark, source_dir, "documents"), "doc_id", "text")
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log10 probability of every document under a model learned from six of seven folds."""
    docs = _table(spark, source_dir, "documents")
    held_out = fold_of("doc_id", 7) == 2
    scored = lm_scoring.score_texts(docs, ["doc_id"], "text", ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def identify_document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from the labels of three of four folds."""
    docs = _table(spark, source_dir, "documents")
    held_out = fold_of("doc_id", 4) == 2
    found = language_id.identify_languages(docs.select("doc_id", "text", "lang"), "text", "lang", ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    vectors = _table(spark, source_dir, "embeddings")
    return nearest_neighbours.nearest_neighbours(vectors, "vec_id", "embedding", F.col("vec_id") % 50 == 0)


def tokenizer_file(name: str = TOKENIZER) -> str:
    """A vocabulary, by default the byte-level one, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenize(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write token files for ``docs`` and tell, from the files, where each document lies."""
    folder = new_run_dir(spark, "tokens")
    manifest = token_files.write_token_files(docs, "doc_id", "text", tokenizer_file(), folder)
    return token_files.read_token_files(manifest, "doc_id").select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def tokenize_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Position, length and checksum of every document's token ids in the written files."""
    return tokenize(spark, _table(spark, source_dir, "documents"))


def find_benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, exactly or reworded."""
    return decontamination.find_contamination(
        _table(spark, source_dir, "documents"), "doc_id", "text", _table(spark, source_dir, "benchmark"), "item_id", "text"
    )


def mix_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "source", mixing.word_count("text").alias("size"))
    mixed = mixing.mix_sources(docs, "doc_id", "source", "size")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("repeats") * F.col("size")).alias("taken"))


def score_document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four of five folds."""
    docs, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")
    held_out = fold_of("doc_id", 5) == 0
    known = toxicity.labelled_sample(docs.select("doc_id", "text"), labels, "doc_id", "toxic", ~held_out)
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), "text", known, "text", "label_value")
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def align_document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the byte-level and the sentence-piece tokens of every document correspond."""
    docs = _table(spark, source_dir, "documents")
    return token_alignment.align_tokenizers(docs, "doc_id", "text", tokenizer_file(), tokenizer_file(PIECE_MODEL))


def group_near_equal_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near-equal vectors with the same label, and the one of each that stays."""
    return vector_groups.group_vectors(_table(spark, source_dir, "embeddings"), "vec_id", "embedding", "label")


def cluster_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sixteen exact integer clusters of all vectors with 64 components."""
    return integer_clusters.cluster_vectors(_table(spark, source_dir, "embeddings"), "vec_id", "embedding", dims=64)
