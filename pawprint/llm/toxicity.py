"""Toxicity by a learned, weighted lexicon matched with an Aho-Corasick automaton.

Texts are folded first: case, look-alike letters of other scripts, and digits
or signs standing for letters. Lexicon entries are beginnings of words that
are far more frequent in toxic than in clean labelled texts. Longer
beginnings that are not, although they start with an entry, are exceptions.
A text's weight per word, set against the labelled texts, gives its score.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LABELLED_ROWS = 20_000
LEXICON_ENTRIES = 4096
PREFIXES = range(3, 11)
LEAST_COUNT = 8
LEAST_RATIO = 5.0
SLICE = 1 << 20

# Letters of other scripts that look like Latin ones, and the Latin letters.
LOOKALIKES = {"а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s", "ј": "j", "ԁ": "d"}
LOOKALIKES |= {"к": "k", "м": "m", "т": "t", "в": "b", "н": "h", "α": "a", "ε": "e", "ο": "o", "ρ": "p", "τ": "t", "υ": "u"}
LOOKALIKES |= {"ν": "v", "ι": "i", "κ": "k", "ı": "i", "ɑ": "a", "ɡ": "g"}
# Digits and signs written in place of letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}
_FOLD = str.maketrans(LOOKALIKES | SUBSTITUTES)
_MARKS = re.compile("[\u00ad\u0300-\u036f\u200b-\u200d\ufeff]")


def fold(text: str) -> str:
    """Lower case, full-width and styled letters made plain, look-alikes and substitutes replaced."""
    if not text.isascii():
        text = _MARKS.sub("", unicodedata.normalize("NFKC", text))
    return text.lower().translate(_FOLD)


def slices(text: str | None) -> Iterator[str]:
    """The folded text in parts of about a megabyte, cut at white space."""
    text, at = text or "", 0
    while at < len(text):
        to = at + SLICE
        while to < len(text) and not text[to].isspace():
            to += 1
        yield fold(text[at:to])
        at = to


@dataclass(frozen=True)
class Lexicon:
    """Weight per word beginning, and the logistic curve over weight per word."""

    weights: dict[str, float]
    slope: float = 1.0
    middle: float = 0.0

    def automaton(self) -> ahocorasick.Automaton:
        matcher = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            matcher.add_word(" " + entry, (len(entry), weight))
        if self.weights:
            matcher.make_automaton()
        return matcher

    def density(self, text: str | None, matcher: ahocorasick.Automaton) -> float:
        """Weight of all matches over the number of words. Of entries matching
        the same word, the longest counts, so exceptions override."""
        total, words = 0.0, 0
        for part in slices(text):
            split = part.split()
            words += len(split)
            if not self.weights:
                continue
            begun, held = -1, 0.0
            for end, (length, weight) in matcher.iter(" " + " ".join(split)):
                if end - length != begun:
                    total, begun = total + held, end - length
                held = weight
            total += held
        return total / max(words, 1)

    def score(self, density: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (curve(density) - self.middle), -30, 30)))


def curve(density: np.ndarray) -> np.ndarray:
    return np.log(np.asarray(density) + 1e-4)


def learn_weights(labelled: DataFrame, text: str, label: str) -> dict[str, float]:
    """Weights of word beginnings from (text, label) rows; at most ``LEXICON_ENTRIES``.

    A word counts once per text, so one text repeating it proves nothing. An
    entry needs a toxic count well above what chance would give it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for words, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                for part in slices(words.as_py()):
                    counts[bool(toxic)].update(set(part.split()))
            if sum(map(len, counts)) > 1 << 20:
                yield from _flush(counts)
        yield from _flush(counts)

    words = labelled.select(text, label).mapInArrow(count, "word string, clean long, toxic long")
    begins = F.transform(F.sequence(F.lit(PREFIXES.start), F.lit(PREFIXES.stop - 1)), lambda n: F.substring("word", F.lit(1), n))
    summed = (
        words.groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .withColumn("entry", F.explode(F.array_distinct(begins)))
        .groupBy("entry").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    clean, toxic = words.agg(F.sum("clean"), F.sum("toxic")).first()
    if not clean or not toxic:
        return {}
    ratio = (F.col("toxic") + 0.5) * clean / ((F.col("clean") + 0.5) * toxic)
    enough = (F.length("entry") >= PREFIXES.start) & (F.col("toxic") + F.col("clean") >= LEAST_COUNT)
    chance = (F.col("toxic") + F.col("clean")) * toxic / (toxic + clean)
    rows = summed.where(enough).select("entry", "toxic", ratio.alias("ratio"), chance.alias("chance"))
    strong = rows.where((F.col("ratio") >= LEAST_RATIO) & (F.col("toxic") >= F.col("chance") + 4 * F.sqrt("chance") + 3))
    strong = strong.orderBy(F.desc("toxic"), "entry").limit(LEXICON_ENTRIES).collect()
    weights: dict[str, float] = {}
    for row in sorted(strong, key=lambda r: (len(r.entry), r.entry)):
        weights[row.entry] = float(np.log(row.ratio))
    if not weights:
        return {}
    stems = F.broadcast(labelled.sparkSession.createDataFrame([(k,) for k in weights], "stem string"))
    beginnings = F.transform(F.sequence(F.lit(PREFIXES.start), F.length("entry")), lambda n: F.substring("entry", F.lit(1), n))
    begun = rows.where(F.col("ratio") < 1.0).select("entry", F.explode(beginnings).alias("stem"))
    exceptions = begun.join(stems, "stem").select("entry").distinct().orderBy("entry").limit(LEXICON_ENTRIES).collect()
    return weights | {row.entry: 0.0 for row in exceptions}


def _flush(counts: tuple[Counter, Counter]) -> Iterator[pa.RecordBatch]:
    words = list(counts[0].keys() | counts[1].keys())
    columns = [pa.array(words, pa.string()), *(pa.array([c[w] for w in words], pa.int64()) for c in counts)]
    yield pa.RecordBatch.from_arrays(columns, names=["word", "clean", "toxic"])
    for c in counts:
        c.clear()


def fit_curve(density: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and middle of the logistic curve: the cut with fewest errors on the sample."""
    x = curve(density)
    if not toxic.any() or toxic.all():
        return 1.0, float(x.max() + 3 if len(x) and not toxic.any() else x.min() - 3 if len(x) else 0.0)
    order = np.argsort(x, kind="stable")
    x, toxic = x[order], toxic[order].astype(bool)
    errors = np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate([np.cumsum(~toxic[::-1])[::-1], [0]])
    edge = np.concatenate([[x[0] - 1], (x[1:] + x[:-1]) / 2, [x[-1] + 1]])
    errors[1:-1][x[1:] == x[:-1]] = len(x) + 1
    best = np.flatnonzero(errors == errors.min())
    return 4.0, float(edge[best[len(best) // 2]])


def score_toxicity(docs: DataFrame, text: str, labelled: DataFrame, labelled_text: str, label: str) -> DataFrame:
    """``docs`` with ``score`` and ``predicted`` added, replacing columns of those names.

    ``labelled`` holds the texts to learn from, at most ``LABELLED_ROWS`` of
    them; rows without a label are ignored. Null and empty texts match
    nothing and get the score of a text without matches. ``predicted`` is 1
    from a score of 0.5. If only one class is labelled, all texts get it.
    """
    rows = labelled.where(F.col(label).isNotNull()).select(F.col(labelled_text).alias("text"), F.col(label).alias("label"))
    weights = learn_weights(rows, "text", "label")
    plain = Lexicon(weights)

    def densities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = plain.automaton()
        for batch in batches:
            found = [plain.density(t.as_py(), matcher) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.float64()), batch.column(1)], names=["density", "label"])

    sample = rows.select("text", F.col("label").cast("int")).mapInArrow(densities, "density double, label int").toPandas()
    slope, middle = fit_curve(sample["density"].to_numpy(), sample["label"].to_numpy() > 0)
    lexicon = Lexicon(weights, slope, middle)
    kept = [c for c in docs.columns if c not in ("score", "predicted")]
    at = kept.index(text)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = lexicon.automaton()
        for batch in batches:
            scores = lexicon.score(np.array([lexicon.density(t.as_py(), matcher) for t in batch.column(at)], float))
            columns = [*batch.columns, pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "score", "predicted"])

    schema = docs.select(*kept).schema
    return docs.select(*kept).mapInArrow(score, schema.add("score", "double").add("predicted", "integer"))


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, label: str, training: Column) -> DataFrame:
    """Texts of at most ``LABELLED_ROWS`` training labels, picked by hash of their key."""
    picked = labels.where(training & F.col(label).isNotNull() & F.col(key).isNotNull()).select(key, label)
    picked = picked.orderBy(F.xxhash64(key), key, label).limit(LABELLED_ROWS)
    return docs.join(F.broadcast(picked.withColumnRenamed(label, "_label")), key).withColumnRenamed("_label", "label_value")
