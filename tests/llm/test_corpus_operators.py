"""Corpus operators against brute force, round trips and held-out labels on small made-up rows."""

from __future__ import annotations

import math
import os
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from pawprint.llm import decontamination, language_id, lm_scoring, mixing, nearest_neighbours, quotations, sharding
from pawprint.llm import simhash, token_files, toxicity
from pawprint.sources.store import new_run_dir

WORDS = "the cat sat on a mat while seven small dogs ran over green hills and far away".split()
TEXTS = [" ".join(WORDS[(i * k) % 16] for k in range(1, 40)) for i in range(12)]
ODD = [None, "", "  \n\t ", "one", "two words", "Ünïcode   text\n\nwith gaps", TEXTS[0], TEXTS[0]]
DOCS = "id long, text string, score string"


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with nulls, blanks and repeats, and a column named like an output."""
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS + ODD)], DOCS)


def test_shards_keep_records_when_one_is_added(spark):
    rows = spark.range(2000).withColumn("slot", F.lit("clash")).union(spark.range(5).selectExpr("NULL", "'x'"))
    placed = sharding.shard_rows(rows, "id", [1, 1, 2]).withColumn("grown", sharding.rendezvous_shard("id", [1, 1, 2, 1]))
    found = placed.toPandas()
    assert len(found) == 2005 and ((found.grown == found["shard"]) | (found.grown == 3)).all()
    assert 800 < (found["shard"] == 2).sum() < 1200
    for _, slots in found.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_equal_brute_force(docs):
    found = simhash.near_duplicates(docs, "id", "text", max_bits=12).toPandas().set_index("id")
    marks = {i: brute_fingerprint(t) for i, t in enumerate(TEXTS + ODD)}
    assert {i: int(f) % 2**64 for i, f in found.fingerprint.items()} == marks
    group = {i: i for i in marks}
    for _ in marks:
        for a in marks:
            group[a] = min(group[b] for b in marks if (marks[a] ^ marks[b]).bit_count() <= 12)
    assert found.component_id.to_dict() == group


def test_long_texts_are_fingerprinted_across_blocks(monkeypatch):
    import pyarrow as pa

    text = " ".join(TEXTS)
    whole = simhash.fingerprint_column(pa.array([text]))
    blocks = simhash.text_blocks
    monkeypatch.setattr(simhash, "text_blocks", lambda column: blocks(column, 64))
    assert simhash.fingerprint_column(pa.array([text])) == whole == brute_fingerprint(text)


def test_base_score_equals_word_counts_and_model_is_a_distribution(docs):
    training = F.col("id") % 3 != 0
    scored = lm_scoring.score_texts(docs, ["id"], "text", training, depth=2).toPandas().set_index("id")
    tokens = {i: [*(t or "").encode().lower().split(), b"\n"] for i, t in enumerate(TEXTS + ODD)}
    count = Counter(w for i, ws in tokens.items() if i % 3 for w in ws)
    total = sum(count.values())
    for i, words in tokens.items():
        base = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in words)
        row = scored.loc[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(count[w] > 0 for w in words), total)
        assert row.base_score == pytest.approx(base) and row.score < 0
    counts = lm_scoring.corpus_counts(docs, "text", F.lit(True), 2).where("kind = 1").select("key", "n")
    every_byte = counts.select(F.explode(F.sequence(F.lit(0), F.lit(255))).alias("byte"), F.expr("key - key % 256").alias("context"))
    asked = every_byte.select((F.col("context") + F.col("byte")).alias("key")).distinct().join(counts, "key", "left")
    rows = asked.select("key", F.coalesce("n", F.lit(0)).alias("n"), F.lit(1).cast("long").alias("seen"))
    model = lm_scoring.context_probabilities(rows, 2).toPandas()
    assert np.allclose((10.0**model.log10).groupby(model.key // 256).sum(), 1, atol=1e-4)


def test_rare_contexts_keep_their_own_estimate_in_a_large_corpus(spark, monkeypatch):
    # "qzjxk" is always followed by "v", but makes up a tiny part of the corpus.
    rows = [(i, "the same old words again " * 4000) for i in range(20)] + [(i, "qzjxkv") for i in range(20, 26)]
    rows += [(100, "qzjxkv"), (101, "qzjxke")]
    df = spark.createDataFrame(rows, "id long, text string")
    scores = lm_scoring.score_texts(df, ["id"], "text", F.col("id") < 100).toPandas().set_index("id").score
    assert scores[100] > -4 and scores[101] < scores[100] - 1
    monkeypatch.setattr(lm_scoring, "FREQUENT_CONTEXT_SHARE", 0.01)
    joined = lm_scoring.score_texts(df, ["id"], "text", F.col("id") < 100).toPandas().set_index("id").score
    assert np.allclose(joined.sort_index(), scores.sort_index(), rtol=1e-5)


def test_languages_are_told_apart_on_held_out_rows(spark):
    kinds = {"xa": "balo miru tesa koli nadu".split(), "xb": "strung wrecht plomb grift krank".split()}
    rows = [(i, lang, " ".join(np.random.default_rng(i).choice(kinds[lang], 12))) for i in range(40) for lang in kinds]
    rows += [(99, "xa", None), (98, None, "123 !!"), (97, "xb", "")]
    df = spark.createDataFrame(rows, "n long, lang string, text string")
    found = language_id.identify_languages(df, "text", "lang", F.col("n") < 20).toPandas()
    assert (found.lang_pred == found.lang)[found.n < 97].all() and found.score.between(0, 1).all()
    assert set(found.lang_pred[found.n >= 97]) == {"und"}
    nothing = language_id.identify_languages(df, "text", "lang", F.lit(False)).toPandas()
    assert set(nothing.lang_pred) == {"und"}


def test_neighbours_equal_brute_force(spark):
    random = np.random.default_rng(3)
    vectors = [v.tolist() for v in random.standard_normal((60, 8))] + [[1.0] * 8] * 5
    vectors += [None, [0.0] * 8, [float("nan")] * 8, [None] + [1.0] * 7, []]
    df = spark.createDataFrame(list(enumerate(vectors)), "id long, v array<double>")
    found = nearest_neighbours.nearest_neighbours(df, "id", "v", F.col("id") % 4 == 0, k=3, block_rows=16).toPandas()
    usable = np.array(vectors[:65])
    unit = usable / np.linalg.norm(usable, axis=1, keepdims=True)
    for query in range(0, 65, 4):
        order = sorted((-round(float(unit[query] @ unit[i]), 12), i) for i in range(65) if i != query)[:3]
        assert found[found.query_id == query].sort_values("rank")["id"].tolist() == [i for _, i in order]
    assert set(found.query_id) == set(range(0, 65, 4))


def test_token_files_round_trip(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = new_run_dir(spark, "token_test")
    manifest = token_files.write_token_files(docs, "id", "text", path, folder, files=3)
    found = token_files.read_token_files(manifest, "id").toPandas().sort_values("id")
    whole, start = token_files.Encoder(open(path, encoding="utf-8").read()), 0
    for row, text in zip(found.itertuples(), TEXTS + ODD):
        assert (bytes(row.ids), row.start) == (whole.ids(text or "") + bytes(4), start)
        start += len(row.ids) // 4
    first = manifest.orderBy("file").first()
    assert [key for key, _, _ in token_files.read_file(first.path, {1})] == [1]


def test_benchmark_items_are_found_reworded_and_clean_texts_left(spark):
    item = "Quartz lanterns drift above copper rivers. Silent otters carry seventeen amber keys home."
    reworded = item.replace("drift", "float").replace("carry", "bring")
    rows = [(1, f"{TEXTS[1]} {item} {TEXTS[2]}", 0), (2, reworded, 0), (3, TEXTS[3], 0), (4, None, 0), (5, "", 0)]
    df = spark.createDataFrame(rows, "id long, text string, item long")
    bench = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "")], "item_id long, text string")
    found = decontamination.find_contamination(df, "id", "text", bench, "item_id", "text").toPandas()
    assert sorted(zip(found["id"], found.item_id)) == [(1, 7), (2, 7)]
    assert decontamination.find_contamination(df, "id", "text", bench.limit(0), "item_id", "text").count() == 0


def test_conversations_are_rebuilt_from_quotations(spark):
    # Made-up mail turns.
    rows = [
        ("a", 1, "Shall we meet?"),
        ("b", 2, "Yes, at noon.\n> Shall we meet?"),
        ("c", 3, "Fine.\n\nOn Monday Bo wrote:\n> YES,  at noon.\n> > Shall we meet?"),
        ("d", 1, None),
        ("e", 4, "> never said"),
    ]
    df = spark.createDataFrame(rows, "id string, at int, text string")
    found = {r.id: (r.parent, r.conversation, r.depth, r.text) for r in quotations.link_quotations(df, "id", "text", "at").collect()}
    assert found["c"] == ("b", "a", 2, "Fine.") and found["b"] == ("a", "a", 1, "Yes, at noon.")
    assert found["a"][:3] == (None, "a", 0) and found["d"] == (None, "d", 0, "") and found["e"][:3] == (None, "e", 0)


def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, ["a", "b", "c", None][i % 4], 10 + i % 7) for i in range(4000)] + [(9000, "d", None), (9001, "a", 0)]
    df = spark.createDataFrame(rows, "id long, source string, size long")
    mixed = mixing.mix_sources(df, "id", "source", "size").toPandas()
    again = mixing.mix_sources(df.repartition(3), "id", "source", "size").toPandas()
    assert mixed.sort_values("id").repeats.tolist() == again.sort_values("id").repeats.tolist()
    mixed["taken"] = mixed["size"] * mixed.repeats
    by_source = mixed.groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "source_size": "first"})
    assert (abs(by_source.taken - by_source.target) <= 20).all() and mixed.repeats.max() <= 2
    assert by_source.target.sum() == pytest.approx(1.5 * mixed["size"].sum())


def test_toxic_words_are_learned_and_unmasked(spark):
    # Made-up insults.
    clean = [(i, " ".join(np.random.default_rng(i).choice(WORDS, 30)), 0) for i in range(60)]
    toxic = [(100 + i, f"{clean[i][1]} you grumbolt", 1) for i in range(30)]
    df = spark.createDataFrame(clean + toxic, "id long, text string, label int")
    asked = spark.createDataFrame([(1, "such a GRUMB0LT he is"), (2, TEXTS[1]), (3, None), (4, "")], "id long, text string")
    found = toxicity.score_toxicity(asked, "text", df, "text", "label").toPandas().set_index("id")
    assert found.predicted.to_dict() == {1: 1, 2: 0, 3: 0, 4: 0} and found.score.between(0, 1).all()


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    assert simhash.near_duplicates(none, "id", "text").count() == 0
    assert lm_scoring.score_texts(none, ["id"], "text", F.lit(True), depth=1).count() == 0
    assert sharding.shard_rows(none, "id", [1.0]).count() == 0
    assert mixing.mix_sources(none.withColumn("n", F.lit(1)), "id", "score", "n").count() == 0


def test_exact_copies_of_every_item_of_a_large_benchmark_are_found(spark):
    # Short items share no words with the long ones, which outweigh them and surround their copies.
    items = [" ".join(f"w{i}x{j}" for j in range(30 if i < 400 else 10)) for i in range(1100)]
    around = " ".join(f"w{i}x0" for i in range(40))
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = spark.createDataFrame([(i, f"{around} {items[i]} {around}") for i in range(0, 1100, 10)], "id long, text string")
    found = decontamination.find_contamination(docs, "id", "text", bench, "item_id", "text").where("id = item_id")
    assert found.count() == docs.count()


def test_partly_quoting_replies_find_their_message(spark):
    # Made-up mail turns.
    rows = [
        ("x", 0, "Hello all,\nnothing new."),
        ("a", 1, "Hello all,\nthe hall is booked.\n\nWho brings tea?\nWho brings cake?"),
        ("b", 2, "I do.\n> Who brings tea?"),
        ("c", 3, "> Hello all,\n> the hall is booked.\nGood.\n> Who brings cake?\nNot me."),
    ]
    df = spark.createDataFrame(rows, "id string, at int, text string")
    found = {r.id: (r.parent, r.conversation) for r in quotations.link_quotations(df, "id", "text", "at").collect()}
    assert found == {"x": (None, "x"), "a": (None, "a"), "b": ("a", "a"), "c": ("a", "a")}


def test_repeated_rows_take_no_places_of_other_neighbours(spark):
    rows = [(i, [1.0, i / 10]) for i in range(8)] + [(1, [1.0, 0.1])] * 6
    df = spark.createDataFrame(rows, "id long, v array<double>")
    found = nearest_neighbours.nearest_neighbours(df, "id", "v", F.col("id") == 0, k=5).toPandas()
    assert found.sort_values("rank")["id"].tolist() == [1, 2, 3, 4, 5]


def test_pieces_give_the_ids_of_whole_texts(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "KEPT_PIECES", 50)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as source:
        definition = source.read()
    random, parts = np.random.default_rng(5), [" ", "  ", "\n", "\n\n", "\t", "\r\n", "\u00a0", "\u3000", "\0", "<|endoftext|>"]
    parts += [*"a,.'", "it's", "Über", "naïve!", "12", "語", "😀", "e\u0301", "(see)", "don't..."] * 2
    texts = ["", " ", "a ", "\na"] + ["".join(random.choice(parts, 12)) for _ in range(3000)]
    whole = Tokenizer.from_str(definition)
    encoder = token_files.Encoder(definition)
    found = [ids for at in range(0, len(texts), 100) for ids in encoder.encode(texts[at : at + 100])]
    for text, ids in zip(texts, found, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_long_texts_are_cut_alike_in_every_block(monkeypatch):
    text = np.frombuffer("It's a\u3000 b\u00a0 naïve,\n\tword.\nNext\r\n (x) “so” 12 é ".encode() * 9, np.uint8)
    whole = token_files._cuts(text)
    for size in (1, 2, 3, 7, 64):
        monkeypatch.setattr(token_files, "BLOCK_BYTES", size)
        assert (token_files._cuts(text) == whole).all()


def test_encoder_forgets_rare_pieces(monkeypatch):
    monkeypatch.setattr(token_files, "KEPT_PIECES", 1000)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as source:
        encoder = token_files.Encoder(source.read())
    letters = np.random.default_rng(3).choice(list("abcdefgh"), (50_000, 9))
    text = " ".join("".join(word) for word in letters)
    tracemalloc.start()
    try:
        assert encoder.encode([text, text]) == [encoder.ids(text)] * 2
        assert tracemalloc.get_traced_memory()[0] < 2_000_000
    finally:
        tracemalloc.stop()
