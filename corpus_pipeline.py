"""From raw documents to token files: the corpus pipeline, stage by stage.

Every stage takes the session, the documents its predecessor kept and the
folder of the source tables. All but the last return the documents they keep,
with the same columns. ``run`` stores each stage's result as Parquet in the
shared folder before the next stage reads it.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawprint.llm import decontamination, language_id, mixing, queries, simhash
from pawprint.sources.store import materialize, new_run_dir


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, languages: Collection[str] | None = None
) -> DataFrame:
    """Drop documents whose language can't be told, or isn't one of ``languages`` if those are given.

    Null texts and texts without a letter go. If no document is labelled, no
    language can be learned, and all texts with a letter stay.
    """
    columns = docs.select([F.col(c).alias(f"doc_{c}") for c in docs.columns])
    found = language_id.identify_languages(columns, "doc_text", "doc_lang", F.lit(True))
    told = F.col("lang_pred") != language_id.UNDETERMINED
    if languages is not None:
        told = F.col("lang_pred").isin(*languages)
    elif docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).isEmpty():
        told = F.col("doc_text").rlike(r"\p{L}")
    kept = found.where(told)
    return kept.select([F.col(f"doc_{c}").alias(c) for c in docs.columns])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies.

    Of rows with the same id one stays; rows without an id all stay.
    """
    groups = simhash.near_duplicates(docs, "doc_id", "text")
    copies = groups.where("component_id != doc_id").select("doc_id").distinct()
    rest = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    return rest.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).union(rest.where("doc_id IS NULL"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, exactly or reworded."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    found = decontamination.find_contamination(docs, "doc_id", "text", benchmark, "item_id", "text")
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take every document as often as the mix of sources asks for; repeats are rows of their own."""
    sized = docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    mixed = mixing.mix_sources(sized, "doc_id", "source", "size")
    times = mixed.groupBy(F.col("doc_id").alias("_id")).agg(F.max("repeats").alias("_times"))
    taken = docs.join(times.where("_times > 0"), F.col("doc_id").eqNullSafe(F.col("_id")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return where each document lies in them."""
    return queries.tokenize(spark, docs)


STAGES = [
    ("language ID", keep_identified_languages),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("mixing sources to target weights", mix_to_weights),
    ("token-ID output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, start=1):
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
