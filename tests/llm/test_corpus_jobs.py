"""The corpus jobs and the pipeline over whole small tables."""

from __future__ import annotations

import re
import zlib

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pawprint.llm import queries


@pytest.fixture(scope="module")
def source(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def texts(source):
    docs = pq.read_table(f"{source}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    return {d["doc_id"]: d["text"] or "" for d in docs}


def rows(df, key="doc_id"):
    found = df.collect()
    assert len({r[key] for r in found}) == len(found)
    return {r[key]: r for r in found}


def fold(key, folds):
    return zlib.crc32(str(key).encode()) % folds


def test_shards_hold_sizes_and_checksums_of_all_documents(spark, source, texts):
    found = rows(queries.shard_documents(spark, source))
    raw = {i: t.encode() for i, t in texts.items()}
    assert {i: (r["size"], r.text_crc32) for i, r in found.items()} == {i: (len(b) + 1, zlib.crc32(b)) for i, b in raw.items()}


def test_fingerprints_are_sixteen_hexadecimal_digits(spark, source, texts):
    found = rows(queries.group_near_duplicates(spark, source))
    assert found.keys() == texts.keys() and all(re.fullmatch("[0-9a-f]{16}", r.fingerprint) for r in found.values())
    assert all(r.component_id <= i for i, r in found.items())


@pytest.mark.parametrize(
    "job,folds,left_out",
    [(queries.identify_document_languages, 4, 2), (queries.score_document_toxicity, 5, 0), (queries.score_documents, 7, 2)],
)
def test_held_out_documents_are_those_of_one_fold(spark, source, texts, job, folds, left_out):
    found = rows(job(spark, source))
    assert {i: r.held_out for i, r in found.items()} == {i: fold(i, folds) == left_out for i in texts}


def test_unlabelled_documents_stay_and_chosen_languages_are_kept(spark):
    # Made-up languages.
    docs = [(1, "balo miru tesa koli", "xa"), (2, "strung wrecht plomb", "xb"), (3, "12 !", None), (4, None, "xa")]
    df = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    ids = lambda kept: sorted(r.doc_id for r in kept.collect())
    assert ids(corpus_pipeline.keep_identified_languages(spark, df, "")) == [1, 2]
    assert ids(corpus_pipeline.keep_identified_languages(spark, df, "", languages=["xb"])) == [2]
    unlabelled = df.selectExpr("doc_id", "text", "CAST(NULL AS string) AS lang")
    assert ids(corpus_pipeline.keep_identified_languages(spark, unlabelled, "")) == [1, 2]


def test_pipeline_writes_kept_documents(spark, source, texts):
    found = corpus_pipeline.run(spark, source).collect()
    assert found and {r.doc_id for r in found} <= texts.keys()
    ends = sorted((r.start, r.start + r.n_tokens) for r in found)
    assert ends[0][0] == 0 and all(end == start for (_, end), (start, _) in zip(ends, ends[1:]))
