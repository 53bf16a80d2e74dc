"""Find benchmark passages in documents, reworded ones included.

Passages are weighed as TF-IDF vectors over the benchmark's words, with word
frequencies counted over all documents, and projected into the latent space of
a randomised singular value decomposition. A space serves no more items than
it has dimensions, so it holds each of them in full. Document passages near a benchmark
item there are candidates. A candidate counts when the longest common
subsequence of words covers enough of the item, and of its answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawprint.llm.text_arrays import TextBlock, text_blocks
from pawprint.sources.store import materialize, new_run_dir

WINDOW, STRIDE = 32, 16
RANK = 256
COSINE = 0.5
COVERED = 0.7
ANSWER_COVERED = 0.5
# A passage needs this part of the squared weights that fit into it from an item.
LEAST_MASS = 0.4
ITEMS_AT_ONCE = 4096
COMMON_SHARE = 1e-4


def word_hashes(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a block's words without punctuation, and the number of words of each text."""
    starts, ends, counts = block.words(block.punctuated)
    return block.hashes(starts, ends), counts


def word_lists(texts: pa.Array) -> list[np.ndarray]:
    """The word hashes of each text. For short texts, which fit into memory together."""
    out: list[list[np.ndarray]] = [[] for _ in range(len(texts))]
    for block in text_blocks(texts):
        hashed, counts = word_hashes(block)
        for row, part in zip(block.rows, np.split(hashed, np.cumsum(counts)[:-1])):
            out[row].append(part)
    return [np.concatenate(parts) if parts else np.empty(0, np.uint64) for parts in out]


def common_length(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence; one bit per element of ``a``."""
    places: dict[int, int] = {}
    for i, value in enumerate(a.tolist()):
        places[value] = places.get(value, 0) | 1 << i
    whole = (1 << len(a)) - 1
    row = whole
    for value in b.tolist():
        shared = row & places.get(value, 0)
        row = (row + shared | row - shared) & whole
    return len(a) - row.bit_count()


@dataclass(frozen=True)
class Items:
    """Benchmark items: ids, word hashes, and how many words at the end are the answer."""

    ids: list
    words: list[np.ndarray]
    answers: list[int]

    @property
    def vocabulary(self) -> np.ndarray:
        return np.unique(np.concatenate([np.empty(0, np.uint64), *self.words]))

    def parts(self, size: int) -> list[Items]:
        """The items in runs of at most ``size``."""
        runs = [slice(at, at + size) for at in range(0, len(self.ids), size)]
        return [Items(self.ids[run], self.words[run], self.answers[run]) for run in runs]


@dataclass(frozen=True)
class LatentSpace:
    vocabulary: np.ndarray
    weights: np.ndarray
    projection: np.ndarray
    items: np.ndarray
    least_mass: np.ndarray


def count_words(docs: DataFrame, text: str, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """How often each word of a bounded vocabulary occurs in all documents, and all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, found = 0, np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                hashed, _ = word_hashes(block)
                total += len(hashed)
                found += np.bincount(_places(vocabulary, hashed), minlength=len(found))
        found[-1] = total
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], names=["word", "n"])

    rows = docs.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(vocabulary) + 1, np.int64)
    counts[rows["word"].to_numpy()] = rows["n"].to_numpy()
    return counts[:-1], int(counts[-1])


def _places(vocabulary: np.ndarray, hashed: np.ndarray) -> np.ndarray:
    """Position of each word in the sorted vocabulary, or its length for other words."""
    at = np.searchsorted(vocabulary, hashed)
    at[at == len(vocabulary)] = 0
    at[vocabulary[at] != hashed] = len(vocabulary)
    return at


def latent_space(spark, items: Items, counts: np.ndarray, total: int, rank: int = RANK) -> LatentSpace:
    """Randomised SVD of the items' TF-IDF matrix, its products summed over Spark tasks.

    Common words weigh little: a word making up ``COMMON_SHARE`` of the corpus
    weighs log 2, one a hundred times as frequent a hundredth of that.
    """
    vocabulary = items.vocabulary
    weights = np.log1p(COMMON_SHARE * max(total, 1) / np.maximum(counts, 1)).astype(np.float32)
    rank = min(rank, len(items.ids), len(vocabulary))
    rows = [(np.searchsorted(vocabulary, words).tolist(),) for words in items.words]
    matrix = spark.createDataFrame(rows, "words array<int>").repartition(max(1, len(rows) // 512))

    def times_transposed(basis: np.ndarray) -> np.ndarray:
        """A'(A basis), with one partial product per task."""

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out = np.zeros(basis.shape)
            for batch in batches:
                for words in batch.column(0):
                    at = np.array(words.as_py(), np.int64)
                    np.add.at(out, at, weights[at, None] * (weights[at] @ basis[at]))
            yield pa.RecordBatch.from_arrays([pa.array([out.tobytes()])], names=["part"])

        parts = matrix.mapInArrow(multiply, "part binary").toLocalIterator()
        return sum((np.frombuffer(row.part).reshape(basis.shape) for row in parts), np.zeros(basis.shape))

    random = np.random.default_rng(0).standard_normal((len(vocabulary), rank))
    basis, _ = np.linalg.qr(times_transposed(np.linalg.qr(times_transposed(random))[0]))
    _, turn = np.linalg.eigh(basis.T @ times_transposed(basis))
    projection = (basis @ turn[:, ::-1]).astype(np.float32) * weights[:, None]
    latent = np.stack([projection[np.searchsorted(vocabulary, words)].sum(axis=0) for words in items.words])
    mass = np.array([(weights[np.unique(np.searchsorted(vocabulary, words))] ** 2).sum() for words in items.words])
    inside = np.array([min(1.0, (WINDOW - STRIDE / 2) / len(words)) for words in items.words])
    return LatentSpace(
        vocabulary,
        weights,
        np.vstack([projection, np.zeros((1, rank), np.float32)]),
        latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12),
        LEAST_MASS * mass * inside,
    )


def search_words(hashed: np.ndarray, space: LatentSpace, items: Items) -> Iterator[tuple[int, float, float]]:
    """(item, cosine, covered share) of the items found in one run of words."""
    at = _places(space.vocabulary, hashed)
    squares = np.append(space.weights, 0.0)[at].astype(np.float64) ** 2
    summed = np.concatenate([[0.0], np.cumsum(squares)])
    begin = np.arange(0, max(len(hashed) - STRIDE, 1), STRIDE)
    mass = summed[np.minimum(begin + WINDOW, len(hashed))] - summed[begin]
    heavy, mass = begin[mass >= space.least_mass.min()], mass[mass >= space.least_mass.min()]
    for some in range(0, len(heavy), 1024):
        first = heavy[some : some + 1024]
        places = first[:, None] + np.arange(WINDOW)
        inside = np.where(places < len(at), at[np.minimum(places, len(at) - 1)], len(space.vocabulary))
        latent = space.projection[inside].sum(axis=1)
        near = latent @ space.items.T / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)
        for window, item in zip(*np.nonzero((near >= COSINE) & (mass[some : some + 1024, None] >= space.least_mass))):
            words = items.words[item]
            around = hashed[max(0, first[window] - len(words)) : first[window] + WINDOW + len(words)]
            covered = common_length(words, around) / len(words)
            if covered < COVERED:
                continue
            answer = words[len(words) - items.answers[item] :]
            if common_length(answer, around) >= ANSWER_COVERED * len(answer):
                yield int(item), float(near[window, item]), covered


def read_items(benchmark: DataFrame, key: str, text: str) -> Items:
    """The items of one block. The last sentence or line of an item is its answer."""
    answer = F.regexp_extract(F.rtrim(text), r"([^.!?\n]*)[.!?\s]*$", 1)
    rows = benchmark.select(F.col(key).alias("id"), F.col(text).alias("text"), answer.alias("answer")).orderBy("id", "text").toArrow()
    words, answers = (word_lists(rows[c].combine_chunks()) if len(rows) else [] for c in ("text", "answer"))
    kept = [i for i, w in enumerate(words) if len(w)]
    ids = rows["id"].to_pylist()
    return Items([ids[i] for i in kept], [words[i] for i in kept], [len(answers[i]) for i in kept])


def find_contamination(
    docs: DataFrame, key: str, text: str, benchmark: DataFrame, item_key: str, item_text: str
) -> DataFrame:
    """(key, item_key, similarity, covered): one row per document row and benchmark item found in it.

    ``similarity`` is the best latent cosine and ``covered`` the share of the
    item's words found in order. Null texts and items without words match
    nothing. The benchmark is searched in blocks of about ``ITEMS_AT_ONCE``
    items, every block against all documents; repeated items count once.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "decontamination")
    items = benchmark.where(F.col(item_text).isNotNull()).select(item_key, item_text).distinct()
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    kinds = [frame.schema[c].dataType.simpleString() for frame, c in ((docs, key), (benchmark, item_key))]
    schema = f"doc {kinds[0]}, item {kinds[1]}, similarity double, covered double"
    found = None
    for n in range(blocks):
        part = items.where(F.pmod(F.xxhash64(item_key, item_text), F.lit(blocks)) == n)
        hits = _search_block(docs.select(key, text), read_items(part, item_key, item_text), schema)
        stored = materialize(hits, f"{run}/{n}")
        found = stored if found is None else found.union(stored)
    return found.select(F.col("doc").alias(key), F.col("item").alias(item_key), "similarity", "covered")


def _search_block(docs: DataFrame, items: Items, schema: str) -> DataFrame:
    spark = docs.sparkSession
    if not items.ids:
        return spark.createDataFrame([], schema)
    counts, total = count_words(docs, docs.columns[1], items.vocabulary)
    places = lambda part: np.searchsorted(items.vocabulary, part.vocabulary)
    spaces = [(latent_space(spark, part, counts[places(part)], total), part) for part in items.parts(RANK)]
    shared = spark.sparkContext.broadcast(spaces)
    longest = max(map(len, items.words)) + WINDOW

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spaces = shared.value
        for batch in batches:
            best: dict[tuple[int, int, int], tuple[float, float]] = {}
            carried = np.empty(0, np.uint64)
            for block in text_blocks(batch.column(1)):
                hashed, counts = word_hashes(block)
                if len(carried):
                    hashed, counts = np.concatenate([carried, hashed]), counts + len(carried)
                # A long text goes on in the next block, with the words before the cut.
                carried = np.empty(0, np.uint64) if block.closes[-1] else hashed[-2 * longest :]
                last = np.cumsum(counts)
                for row, begin, end in zip(block.rows.tolist(), (last - counts).tolist(), last.tolist()):
                    for n, (space, part) in enumerate(spaces) if end > begin else ():
                        for item, near, covered in search_words(hashed[begin:end], space, part):
                            best[row, n, item] = max(best.get((row, n, item), (0.0, 0.0)), (near, covered))
            rows = [(batch.column(0)[row].as_py(), spaces[n][1].ids[item], *found) for (row, n, item), found in best.items()]
            columns = [pa.array(column) for column in zip(*rows)]
            if rows:
                yield pa.RecordBatch.from_arrays(columns, names=["doc", "item", "similarity", "covered"])

    return docs.mapInArrow(search, schema)
