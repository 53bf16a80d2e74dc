"""Language identification by cross-parsing against labelled text.

For each language, a suffix automaton recognises every substring of a sample
of its texts. A text is parsed greedily into the longest phrases the
automaton knows; a text in the language needs few of them. The number of
phrases times the bits that point into the sample is the text's code length,
and the language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pawprint.llm.text_arrays import text_blocks

SAMPLE_ROWS = 8
SAMPLE_CHARS = 4096
LANE = 256
UNDETERMINED = "und"

# Bytes that are not letters separate words: ASCII other than a to z.
_SYMBOL = np.zeros(256, dtype=np.uint8)
_SYMBOL[:128] = 0x20
_SYMBOL[97:123] = np.arange(97, 123)
_SYMBOL[128:] = np.arange(128, 256)


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that recognises every substring of ``text``."""
    step: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in text:
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in step[at]:
            step[at][symbol] = new
            at = link[at]
        if at >= 0:
            to = step[at][symbol]
            if length[at] + 1 == length[to]:
                link[new] = to
            else:
                copy = len(step)
                step.append(dict(step[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                while at >= 0 and step[at].get(symbol) == to:
                    step[at][symbol] = copy
                    at = link[at]
                link[to] = link[new] = copy
        last = new
    return step


@dataclass(frozen=True)
class CrossParser:
    """The automata of all languages as one table of ``state * width + symbol``.

    An entry is twice the next state, plus one when a new phrase begins there.
    Symbol 0 pads short lanes and changes nothing; symbol 1 is unknown to all.
    """

    languages: list[str]
    roots: np.ndarray
    bits: np.ndarray
    symbol: np.ndarray
    width: int
    table: np.ndarray

    @staticmethod
    def fit(samples: dict[str, str]) -> CrossParser:
        coded = {}
        for language, text in sorted(samples.items()):
            blocks = text_blocks(pa.array([text]))
            coded[language] = _words_only(np.concatenate([_SYMBOL[b.data] for b in blocks])).tobytes()
        used = sorted(set(b"".join(coded.values())) | {0x20})
        symbol = np.ones(256, dtype=np.uint8)
        symbol[used] = np.arange(2, len(used) + 2)
        width, tables, roots, first = len(used) + 2, [], [], 0
        for text in coded.values():
            steps = suffix_automaton(text)
            table = np.full((len(steps), width), -1, dtype=np.int64)
            for state, step in enumerate(steps):
                for byte, to in step.items():
                    table[state, symbol[byte]] = 2 * (first + to)
            restart = np.where(table[0] >= 0, table[0] + 1, 2 * first + 1)
            table = np.where(table < 0, restart, table)
            table[:, 0] = 2 * (first + np.arange(len(steps)))
            tables.append(table.astype(np.int32))
            roots.append(first)
            first += len(steps)
        bits = np.array([np.log2(max(len(text), 2)) for text in coded.values()])
        whole = np.concatenate(tables).reshape(-1) if tables else np.empty(0, np.int32)
        return CrossParser(list(coded), np.array(roots, np.int32), bits, symbol, width, whole)

    def phrases(self, texts: pa.Array) -> np.ndarray:
        """Phrases needed per text and language. Long texts are parsed in lanes
        of ``LANE`` bytes side by side; a phrase ends with its lane."""
        out = np.zeros((len(texts), len(self.languages)))
        for block in text_blocks(texts):
            symbols = self.symbol[_SYMBOL[block.data]]
            sizes = np.diff(block.bounds)
            lanes = -(-sizes // LANE)
            owner = np.repeat(np.arange(len(sizes)), lanes)
            nth = np.arange(len(owner)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
            begin = block.bounds[owner] + nth * LANE
            length = np.minimum(LANE, block.bounds[owner + 1] - begin)
            places = begin[None, :] + np.arange(LANE)[:, None]
            padded = symbols[np.minimum(places, len(symbols) - 1)]
            padded[np.arange(LANE)[:, None] >= length[None, :]] = 0
            state = np.repeat(self.roots[:, None], len(owner), axis=1)
            count = np.ones(state.shape, np.int32)
            for step in padded:
                to = self.table.take(state * self.width + step)
                count += to & 1
                state = to >> 1
            for language in range(len(self.languages)):
                out[:, language] += np.bincount(block.rows[owner], count[language], minlength=len(texts))
        return out


def _words_only(coded: np.ndarray) -> np.ndarray:
    """Letters with single separators."""
    gap = coded == 0x20
    return coded[~(gap & np.concatenate([[False], gap[:-1]]))]


def has_letter(text: str | None) -> bool:
    return text is not None and (text.isalpha() or any(map(str.isalpha, text)))


def sample_texts(docs: DataFrame, text: str, label: str, training: Column) -> dict[str, str]:
    """Up to ``SAMPLE_ROWS`` labelled training texts per language, chosen by hash,
    with at most ``SAMPLE_CHARS`` characters of each."""
    order = Window.partitionBy("label").orderBy("h", "part")
    rows = (
        docs.where(training & F.col(label).isNotNull() & F.col(text).rlike("\\p{L}"))
        .select(F.col(label).alias("label"), F.xxhash64(text).alias("h"), F.substring(text, 1, SAMPLE_CHARS).alias("part"))
        .withColumn("n", F.row_number().over(order))
        .where(F.col("n") <= SAMPLE_ROWS)
        .orderBy("label", "n")
        .collect()
    )
    samples: dict[str, str] = {}
    for row in rows:
        samples[row.label] = samples.get(row.label, "") + row.part + "\n"
    return samples


def identify_languages(docs: DataFrame, text: str, label: str, training: Column) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` added, replacing columns of those names.

    Automata are fitted on a bounded sample of the rows where ``training`` is
    true and ``label`` is not null. The prediction reads the text alone:
    ``und`` with score 0 for a null text, a text without letters, or when
    nothing could be learned. ``score`` is the winner's share when code
    lengths are read as probabilities; equal code lengths go to the first
    language in order.
    """
    parser = docs.sparkSession.sparkContext.broadcast(CrossParser.fit(sample_texts(docs, text, label, training)))
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    at = kept.index(text)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = parser.value
        for batch in batches:
            texts = batch.column(at)
            lettered = np.fromiter((has_letter(t.as_py()) for t in texts), bool, len(texts))
            best, share = np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts))
            if model.languages:
                code = model.phrases(texts) * model.bits
                winner = code.argmin(axis=1)
                chance = np.exp2(np.maximum(code.min(axis=1, keepdims=True) - code, -1000))
                share = np.where(lettered, 1 / chance.sum(axis=1), 0.0)
                best[lettered] = np.array(model.languages, dtype=object)[winner[lettered]]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(best, pa.string()), pa.array(share)],
                names=[*batch.schema.names, "lang_pred", "score"],
            )

    schema = docs.select(*kept).schema
    return docs.select(*kept).mapInArrow(predict, schema.add("lang_pred", "string").add("score", "double"))
