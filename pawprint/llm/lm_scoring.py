"""Score texts by a context-tree model and by word frequencies of a corpus.

One pass over all texts counts words and byte contexts. The context tree is
weighed in subtrees, spread over the tasks, and gives every byte in its
context a probability. A second pass over all texts looks these up, and the
word frequencies. Tables of any size are looked up in two ways: words and
contexts making up at least a fixed share of the corpus are broadcast (there
can never be more than one over that share of them), all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawprint.llm.context_tree import DEPTH, Subtrees, context_keys, log10_of_bytes
from pawprint.llm.text_arrays import text_blocks
from pawprint.sources.store import materialize, new_run_dir

FREQUENT_SHARE = 1 / (1 << 20)
FREQUENT_CONTEXT_SHARE = 1 / (1 << 22)
END_WORD = 0
MERGE_AT = 1 << 22

WORD, CONTEXT, OTHER_CONTEXT = 0, 1, 2


class _Counts:
    """Distinct keys and their counts, merged whenever many have gathered."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.parts.append((keys, counts))
        self.size += len(keys)

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        if not self.parts:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        keys = np.concatenate([k for k, _ in self.parts])
        order = np.argsort(keys)
        keys, counts = keys[order], np.concatenate([n for _, n in self.parts])[order]
        first = np.flatnonzero(np.concatenate([[len(keys) > 0], keys[1:] != keys[:-1]]))
        self.parts = [(keys[first], np.add.reduceat(counts, first))] if len(first) else []
        self.size = len(first)
        return self.parts[0] if self.parts else (keys, counts)

    def batches(self, kind: int) -> Iterator[pa.RecordBatch]:
        keys, counts = self.merged()
        self.parts, self.size = [], 0
        for at in range(0, len(keys), 1 << 17):
            part = keys[at : at + (1 << 17)].view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(part), kind, np.int32)), pa.array(part), pa.array(counts[at : at + (1 << 17)])],
                names=["kind", "key", "n"],
            )


def corpus_counts(docs: DataFrame, text: str, training: Column, depth: int = DEPTH) -> DataFrame:
    """How often each word and each byte in its context occurs: (kind, key, n).

    Words are those of training texts; contexts of other texts are a kind of their own.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {WORD: _Counts(), CONTEXT: _Counts(), OTHER_CONTEXT: _Counts()}
        for batch in batches:
            learn = batch.column(1)
            kinds[WORD].add(np.array([END_WORD], np.uint64), np.array([learn.true_count], np.int64))
            for kind, texts in ((CONTEXT, batch.column(0).filter(learn)), (OTHER_CONTEXT, batch.column(0).filter(pc.invert(learn)))):
                for block in text_blocks(texts):
                    if kind == CONTEXT:
                        starts, ends, _ = block.words()
                        kinds[WORD].add(*np.unique(block.hashes(starts, ends), return_counts=True))
                    kinds[kind].add(*np.unique(context_keys(block, depth)[0], return_counts=True))
                    for of, counts in kinds.items():
                        if counts.size > MERGE_AT:
                            counts.merged()
                            if counts.size > MERGE_AT // 2:
                                yield from counts.batches(of)
        for kind, counts in kinds.items():
            yield from counts.batches(kind)

    rows = docs.select(text, F.coalesce(training, F.lit(False)))
    partial = rows.mapInArrow(count, "kind int, key long, n long").where("n > 0")
    return partial.groupBy("kind", "key").agg(F.sum("n").alias("n"))


def _whole_subtrees(batches: Iterator[pa.RecordBatch], top: int, depth: int) -> Iterator[tuple[Subtrees, np.ndarray]]:
    """Sorted (key, n, seen) rows as subtrees, none of them cut, and ``seen``."""
    shift, held = np.uint64(8 * (depth - top + 1)), []
    for batch in batches:
        rows = np.stack([column.to_numpy() for column in batch.columns])
        if not rows.shape[1]:
            continue
        context = rows[0].view(np.uint64) >> shift
        cut = int(np.searchsorted(context, context[-1]))
        if held and (cut or held[-1][0, -1].view(np.uint64) >> shift != context[0]):
            whole = np.concatenate([*held, rows[:, :cut]], axis=1)
            yield Subtrees(whole[0].view(np.uint64), whole[1], top, depth), whole[2]
            held = []
        elif cut:
            yield Subtrees(rows[0, :cut].view(np.uint64), rows[1, :cut], top, depth), rows[2, :cut]
        held.append(rows[:, cut:])
    if held:
        whole = np.concatenate(held, axis=1)
        yield Subtrees(whole[0].view(np.uint64), whole[1], top, depth), whole[2]


def context_probabilities(contexts: DataFrame, depth: int = DEPTH) -> DataFrame:
    """(key, seen, log10) for rows (key, n, seen): the probability of each byte in its context.

    The tree is cut below its first depths, those of contexts up to
    ``depth - 3`` bytes. Subtrees are weighed in tasks, then the part above
    them, then tasks mix the estimates from the root down.
    """
    top = max(depth - 3, 0)
    subtree = F.shiftright("key", 8 * (depth - top))
    spread = contexts.select("key", "n", "seen").repartition(subtree).sortWithinPartitions("key")
    up = np.uint64(8 * (depth - top + 1))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for trees, _ in _whole_subtrees(batches, top + 1, depth):
            weighted, _ = trees.weigh()
            n, node = trees.counts[0], trees.nodes[0]
            above = np.zeros(len(n), np.uint64)
            above[node[node >= 0]] = trees.keys[node >= 0] >> up
            row, decision = np.nonzero(n.any(axis=2))
            columns = (above[row].view(np.int64), decision, weighted[row, decision], *n[row, decision].T)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["above", "decision", "weighted", "zeros", "ones"])

    sums = [F.sum(c).alias(c) for c in ("weighted", "zeros", "ones")]
    below = spread.mapInArrow(weigh, "above long, decision long, weighted double, zeros double, ones double")
    below = below.groupBy("above", "decision").agg(*sums).toArrow()
    byte = F.shiftleft(F.shiftright("key", 8 * (depth - top + 1)), 8).bitwiseOR(F.col("key").bitwiseAND(255))
    first = contexts.groupBy(byte.alias("key")).agg(F.sum("n").alias("n")).orderBy("key").toArrow()
    if not len(first):
        return contexts.select("key", "seen", F.lit(0.0).alias("log10"))
    trunk = Subtrees(first["key"].to_numpy().view(np.uint64), first["n"].to_numpy(), 0, top)
    names, begin = np.unique(trunk.keys >> np.uint64(8), return_index=True)
    last = trunk.nodes[-1][begin]
    weighted, counts = np.zeros(trunk.counts[-1].shape[:2]), np.zeros(trunk.counts[-1].shape)
    at = last[np.searchsorted(names, below["above"].to_numpy().view(np.uint64))], below["decision"].to_numpy()
    weighted[at], counts[(*at, 0)], counts[(*at, 1)] = (below[c].to_numpy() for c in ("weighted", "zeros", "ones"))
    _, mixes = trunk.weigh((weighted, counts))
    ones, so_far, reach = trunk.predict(mixes, np.zeros((1, 255)), np.ones((1, 255)))
    ending = np.zeros((len(names), 255), np.float32)
    for estimates, node in zip(ones, trunk.nodes):
        ending[node[begin] >= 0] = estimates[node[begin][node[begin] >= 0]]
    shared = contexts.sparkSession.sparkContext.broadcast(
        (names, last, ending, so_far.astype(np.float32), reach.astype(np.float32))
    )

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, last, ending, so_far, reach = shared.value
        for trees, seen in _whole_subtrees(batches, top + 1, depth):
            above = np.searchsorted(names, trees.keys >> up)
            byte = (trees.keys & np.uint64(255)).astype(np.int64)
            log10 = log10_of_bytes(ending, above, byte)
            node = trees.nodes[0]
            parent = np.zeros(len(trees.counts[0]), np.int64)
            parent[node[node >= 0]] = last[above[node >= 0]]
            ones, _, _ = trees.predict(trees.weigh()[1], so_far[parent], reach[parent])
            for estimates, node in zip(ones, trees.nodes):
                has = node >= 0
                log10[has] = log10_of_bytes(estimates, node[has], byte[has])
            columns = [pa.array(c) for c in (trees.keys.view(np.int64), seen, log10)]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "seen", "log10"])

    return spread.mapInArrow(predict, "key long, seen long, log10 double")


def _lists(rows: list[np.ndarray], values: list[np.ndarray], size: int) -> pa.Array:
    """The values of each row as a list."""
    lengths = np.bincount(np.concatenate(rows), minlength=size)
    lists = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]), np.concatenate(values))
    return lists.cast(pa.list_(pa.int64()))


def score_texts(
    docs: DataFrame,
    key: list[str],
    text: str,
    training: Column,
    depth: int = DEPTH,
) -> DataFrame:
    """One row per row of ``docs``: the ``key`` columns, word counts and two log10 probabilities.

    The models learn from the rows where ``training`` is true. ``score`` is
    the context tree's log10 probability of the text; ``base_score`` adds,
    over words and one end token, log10((c + 1) / (N + V + 1)) with the
    token's training count c, all training tokens N and distinct ones V.
    ``n_known`` counts tokens with c > 0. A null text scores like an empty
    one: its end alone. Repeated rows and null keys are kept, each scored by
    itself. Without training rows every byte is equally likely.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "lm_scoring")
    counts = materialize(corpus_counts(docs, text, training, depth), f"{run}/counts")
    words = counts.where(F.col("kind") == WORD).select(F.col("key").alias("word"), F.col("n").alias("c"))
    learned = F.when(F.col("kind") == CONTEXT, F.col("n")).otherwise(0)
    contexts = counts.where(F.col("kind") != WORD).groupBy("key").agg(F.sum(learned).alias("n"), F.sum("n").alias("seen"))
    chances = materialize(context_probabilities(materialize(contexts, f"{run}/contexts"), depth), f"{run}/chances")
    total, distinct = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("c")).first()
    coded = chances.agg(F.coalesce(F.sum("seen"), F.lit(0))).first()[0]
    usual = chances.where(F.col("seen") >= coded * FREQUENT_CONTEXT_SHARE).select("key", "log10").toArrow()
    order = np.argsort(usual["key"].to_numpy())
    model = spark.sparkContext.broadcast(
        (usual["key"].to_numpy()[order].view(np.uint64), usual["log10"].to_numpy()[order].astype(np.float32))
    )
    # At most 1 / FREQUENT_SHARE words can each make up that share of all tokens.
    often = words.where((F.col("c") >= total * FREQUENT_SHARE) | (F.col("word") == END_WORD)).toArrow()
    order = np.argsort(often["word"].to_numpy())
    frequent = spark.sparkContext.broadcast((often["word"].to_numpy()[order], often["c"].to_numpy()[order]))
    unseen = float(np.log10(total + distinct + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (usual, chance), (known, times) = model.value, frequent.value
        end = int(np.searchsorted(known, END_WORD))
        end_count = int(times[end]) if end < len(known) and known[end] == END_WORD else 0
        logs = np.log10(times + 1.0) - unseen
        row_id = TaskContext.get().partitionId() << 33
        for batch in batches:
            rows = batch.num_rows
            n_tokens, n_known = np.ones(rows, np.int64), np.full(rows, int(end_count > 0), np.int64)
            base, scores = np.full(rows, np.log10(end_count + 1.0) - unseen), np.zeros(rows)
            rare_words, rare_rows = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            rare_contexts, context_rows = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for block in text_blocks(batch.column(batch.num_columns - 1)):
                starts, ends, n_words = block.words()
                keys, bounds = context_keys(block, depth)
                distinct, which = np.unique(keys, return_inverse=True)
                at = np.minimum(np.searchsorted(usual, distinct), max(len(usual) - 1, 0))
                hit = usual[at] == distinct if len(usual) else np.zeros(len(distinct), bool)
                logs10 = np.where(hit, chance[at], 0) if len(usual) else np.zeros(len(distinct))
                summed = np.concatenate([[0.0], np.cumsum(logs10[which], dtype=np.float64)])
                np.add.at(scores, block.rows, np.diff(summed[bounds]))
                rare_contexts.append(keys[~hit[which]].view(np.int64))
                context_rows.append(np.repeat(block.rows, np.diff(bounds))[~hit[which]])
                np.add.at(n_tokens, block.rows, n_words)
                hashed = block.hashes(starts, ends).view(np.int64)
                of = np.repeat(block.rows, n_words)
                at = np.minimum(np.searchsorted(known, hashed), max(len(known) - 1, 0))
                hit = known[at] == hashed if len(known) else np.zeros(len(hashed), bool)
                base += np.bincount(of[hit], logs[at[hit]], minlength=rows)
                n_known += np.bincount(of[hit], minlength=rows)
                rare_words.append(hashed[~hit])
                rare_rows.append(of[~hit])
            rare = [_lists(rare_rows, rare_words, rows), _lists(context_rows, rare_contexts, rows)]
            numbers = np.arange(row_id, row_id + rows)
            row_id += rows
            columns = map(pa.array, (numbers, n_tokens, n_known, base, scores))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *columns, *rare],
                names=[*batch.schema.names[:-1], "_row", "_tokens", "_known", "_base", "_score", "_rare", "_contexts"],
            )

    keys = [F.col(c).alias(f"k{i}") for i, c in enumerate(key)]
    fields = "".join(f"k{i} {docs.schema[c].dataType.simpleString()}, " for i, c in enumerate(key))
    scored = materialize(
        docs.select(*keys, text).mapInArrow(
            score, f"{fields}_row long, _tokens long, _known long, _base double, _score double, _rare array<bigint>, _contexts array<bigint>"
        ),
        f"{run}/scored",
    )
    rare = (
        scored.select("_row", F.explode("_rare").alias("word"))
        .groupBy("_row", "word")
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(words, "word", "left")
        .groupBy("_row")
        .agg(
            F.sum(F.col("_n") * (F.log10(F.coalesce("c", F.lit(0)) + 1.0) - unseen)).alias("_rare_base"),
            F.sum(F.when(F.col("c") > 0, F.col("_n")).otherwise(0)).alias("_rare_known"),
        )
    )
    rare_scores = (
        scored.select("_row", F.explode("_contexts").alias("key"))
        .join(chances.select("key", "log10"), "key")
        .groupBy("_row")
        .agg(F.sum("log10").alias("_rare_score"))
    )
    return scored.drop("_rare", "_contexts").join(rare, "_row", "left").join(rare_scores, "_row", "left").select(
        *[F.col(f"k{i}").alias(c) for i, c in enumerate(key)],
        F.col("_tokens").alias("n_tokens"),
        (F.col("_known") + F.coalesce("_rare_known", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("_base") + F.coalesce("_rare_base", F.lit(0.0))).alias("base_score"),
        (F.col("_score") + F.coalesce("_rare_score", F.lit(0.0))).alias("score"),
    )
