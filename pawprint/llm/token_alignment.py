"""Alignment of two tokenizers' ids over the same bytes.

A and B tokens of a text are intervals of its bytes. Sorted by start, with the
running maximum of their ends, they fall into groups: one begins wherever a
start reaches that maximum, which is where both tokenizers end a token. All A
and B tokens of a group are linked.

Neither tokenizer joins a token across a space that follows a visible
character, so texts are cut there and each different piece is aligned once per
block of texts.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pawprint.sources.store import materialize, new_run_dir

BLOCK_CHARS = 1 << 20
# A pair is frequent above one part in so many of all (document, pair) rows; there can't be more such pairs.
FREQUENT_PAIRS = 1 << 18
# From a space to the next space that follows a visible character.
PIECE = re.compile(r" \s*+\S*+(?:[^\S ]\s*+\S*+)*+")
# The split of byte-level vocabularies into words, numbers, signs and white space.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE_SIGN = "▁"
# What follows an id in the text of groups: another of its side, the other side, a group, the end.
SIGNS = (",", "|", ";", "\n")


def byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, all other bytes in
    order for the characters from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


@dataclass
class Alignment:
    """Aligned pieces: per piece its token, group and link counts, its groups as
    text, and its linked id pairs with how often each occurs."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    whole: np.ndarray
    groups: list[str]
    pair_bounds: np.ndarray
    pairs: np.ndarray
    times: np.ndarray


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All of ``starts[i] .. starts[i] + counts[i] - 1``, one after another."""
    before = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) + np.repeat(starts - before, counts)


class Aligner:
    """Both tokenizers, with the bytes of every token.

    A's ids must follow the order of its merges, as those of public byte-level
    vocabularies do.
    """

    def __init__(self, definition_a: str, model_b: bytes) -> None:
        model, value = json.loads(definition_a)["model"], byte_values()
        merged = [(pair if isinstance(pair, str) else " ".join(pair)).replace(" ", "") for pair in model["merges"]]
        ranks = {bytes(value[c] for c in token): model["vocab"][token] for token in [*value, *merged]}
        if list(ranks.values())[256:] != sorted(list(ranks.values())[256:]):
            raise ValueError("the vocabulary isn't in the order of its merges")
        self.a = tiktoken.Encoding("a", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.size_a = np.zeros(max(ranks.values()) + 1, np.int64)
        self.size_a[list(ranks.values())] = list(map(len, ranks))
        self.b = SentencePieceProcessor(model_proto=model_b)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE_SIGN, " ").encode() for i, p in enumerate(pieces)]
        self.size_b = np.array(list(map(len, bytes_b)))
        self.data_b, self.first_b = np.frombuffer(b"".join(bytes_b), np.uint8), np.cumsum(self.size_b) - self.size_b
        self.lone_space = self.b.piece_to_id(SPACE_SIGN)
        self.cuttable = not any(re.search(f"[^{SPACE_SIGN}]{SPACE_SIGN}", p) for p in pieces)
        self.n_names = max(len(self.size_a), len(pieces))
        self.names = [f"{i}{sign}" for sign in SIGNS for i in range(self.n_names)]

    def cut(self, spaced: str) -> list[str]:
        """The pieces of a text that begins with a space."""
        return PIECE.findall(spaced) if self.cuttable else [spaced]

    def align(self, pieces: list[str]) -> Alignment:
        """Coalesce the intervals of all tokens of all pieces, which lie one after another.

        Each piece begins with a space; those that end in white space come last.
        """
        n = len(pieces)
        raw, length = np.frombuffer("".join(pieces).encode(), np.uint8), np.array(list(map(len, map(str.encode, pieces))))
        # No token of A crosses from a visible character to a space, so most pieces can go as one text.
        closed = next((i for i, p in enumerate(pieces) if p[-1].isspace()), n)
        a = np.array([*self.a.encode_ordinary("".join(pieces[:closed])), *(i for p in pieces[closed:] for i in self.a.encode_ordinary(p))])
        n_a = np.diff(np.searchsorted(np.cumsum(self.size_a[a]), np.cumsum(length), side="right"), prepend=0)
        # B puts the first space there itself.
        ids_b = [ids or [self.lone_space] for ids in self.b.encode([p[1:] for p in pieces], num_threads=1)]
        b, n_b = np.array(list(chain.from_iterable(ids_b))), np.array(list(map(len, ids_b)))
        size_a, size_b = self.size_a[a], self.size_b[b]
        length_b = np.add.reduceat(size_b, np.cumsum(n_b) - n_b)

        # A piece that B can't give back must not shift the next one.
        room = np.maximum(length, length_b)
        owner = np.concatenate([np.repeat(np.arange(n), n_a), np.repeat(np.arange(n), n_b)])
        shift = np.cumsum(room) - room
        end = np.concatenate([np.cumsum(size_a), np.cumsum(size_b)])
        end += np.concatenate([np.repeat(shift - np.cumsum(length) + length, n_a), np.repeat(shift - np.cumsum(length_b) + length_b, n_b)])
        start = end - np.concatenate([size_a, size_b])
        kind = np.repeat([0, 1], [len(a), len(b)])
        order = np.lexsort((kind, start))
        reach = np.maximum.accumulate(end[order])
        breaks = np.append(True, start[order][1:] >= reach[:-1])
        group = np.empty(len(order), np.int64)
        group[order] = np.cumsum(breaks) - 1
        group_piece = owner[order][breaks]

        pairs, times, at_group = linked_pairs(group[: len(a)], a, group[len(a) :], b, len(group_piece))
        return Alignment(
            n_a,
            n_b,
            np.bincount(group_piece, minlength=n),
            self._gives_back(b, size_b, np.cumsum(length) - length, length, length_b, raw),
            self._described(np.concatenate([a, b]), kind, group, owner),
            np.searchsorted(group_piece[at_group], np.arange(n + 1)),
            pairs,
            times,
        )

    def _gives_back(self, b: np.ndarray, size_b: np.ndarray, at: np.ndarray, length: np.ndarray, length_b: np.ndarray, raw: np.ndarray) -> np.ndarray:
        """Whether the bytes of each piece's B tokens are the piece; A's always are."""
        joined = self.data_b[ranges(self.first_b[b], size_b)]
        differs = joined != raw[np.minimum(ranges(at, length_b), len(raw) - 1)]
        owner = np.repeat(np.arange(len(length)), length_b)
        return (length == length_b) & (np.bincount(owner[differs], minlength=len(length)) == 0)

    def _described(self, ids: np.ndarray, kind: np.ndarray, group: np.ndarray, owner: np.ndarray) -> list[str]:
        """Every piece's groups as ``a1,a2|b1;a3|b2``."""
        order = np.lexsort((kind, group))
        changes = [np.append(x[order][1:] != x[order][:-1], True) for x in (kind, group, owner)]
        sign = np.select([changes[2], changes[1], changes[0]], [3, 2, 1], 0)
        names = map(self.names.__getitem__, (ids[order] + sign * self.n_names).tolist())
        return "".join(names).split("\n")[:-1]


def linked_pairs(
    in_a: np.ndarray, a: np.ndarray, in_b: np.ndarray, b: np.ndarray, n_groups: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Linked (A id, B id) pairs of every group as one number each, how often each occurs, and its group."""
    sides = []
    for group, ids in ((in_a, a), (in_b, b)):
        key, times = np.unique((group << 32) | ids, return_counts=True)
        sides.append((key & 0xFFFFFFFF, times, np.searchsorted(key >> 32, np.arange(n_groups + 1))))
    (ids_a, times_a, cuts_a), (ids_b, times_b, cuts_b) = sides
    group_of_a = np.repeat(np.arange(n_groups), np.diff(cuts_a))
    partners = np.diff(cuts_b)[group_of_a]
    left = np.repeat(np.arange(len(ids_a)), partners)
    right = ranges(cuts_b[group_of_a], partners)
    return (ids_a[left] << 32) | ids_b[right], times_a[left] * times_b[right], group_of_a[left]


@lru_cache(maxsize=1)
def aligner(definition_a: str, model_b: bytes) -> Aligner:
    """The worker's tokenizers, kept between tasks."""
    return Aligner(definition_a, model_b)


@dataclass
class Summary:
    """What is known of one text while its parts go by."""

    whole: bool = True
    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    digest: "hashlib._Hash | None" = None
    pairs: list[np.ndarray] = field(default_factory=list)
    times: list[np.ndarray] = field(default_factory=list)

    def add(self, found: Alignment, index: list[int]) -> None:
        """Take in the next part of the text, given as places of its pieces in ``found``."""
        at = np.array(index)
        self.whole &= bool(found.whole[at].all())
        if not self.whole:
            self.pairs, self.times = [], []
            return
        self.n_a += int(found.n_a[at].sum())
        self.n_b += int(found.n_b[at].sum())
        self.n_groups += int(found.n_groups[at].sum())
        text = ";".join(map(found.groups.__getitem__, index)).encode()
        if self.digest is None:
            self.digest = hashlib.sha256(text)
        else:
            self.digest.update(b";" + text)
        first = found.pair_bounds[at]
        linked = ranges(first, found.pair_bounds[at + 1] - first)
        self.pairs.append(found.pairs[linked])
        self.times.append(found.times[linked])
        if len(self.pairs) > 1:
            self.pairs, self.times = [[part] for part in self.counted()]

    def counted(self) -> tuple[np.ndarray, np.ndarray]:
        """The different pairs of the text and how often each occurs."""
        if not self.pairs:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        pairs, place = np.unique(np.concatenate(self.pairs), return_inverse=True)
        return pairs, np.bincount(place, np.concatenate(self.times), len(pairs)).astype(np.int64)

    def row(self) -> tuple:
        if not self.whole or self.digest is None:
            return 0, 0, 0, 0, "", np.empty(0, np.int64), np.empty(0, np.int64)
        pairs, times = self.counted()
        return self.n_a, self.n_b, self.n_groups, int(times.sum()), self.digest.hexdigest(), pairs, times


SUMMARY = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"


def summaries(texts: Iterable[str | None], both: Aligner, block_chars: int = BLOCK_CHARS) -> Iterator[tuple]:
    """One row of ``SUMMARY`` per text, in order; pieces are aligned a few megabytes at a time."""
    started, parts, held = [], [], 0
    for text in texts:
        started.append(Summary())
        if not text:
            continue
        pieces = both.cut(" " + text)
        # A very long text goes by in several parts.
        step = max(1, len(pieces) * block_chars // (len(text) + 1))
        for at in range(0, len(pieces), step):
            parts.append((started[-1], pieces[at : at + step]))
            held += min(len(text), block_chars)
            if held >= block_chars:
                settle(parts, both)
                parts, held = [], 0
        if not parts:
            yield from (summary.row() for summary in started)
            started = []
    settle(parts, both)
    yield from (summary.row() for summary in started)


def settle(parts: list[tuple[Summary, list[str]]], both: Aligner) -> None:
    """Align the different pieces of all parts once and add them to their texts."""
    if parts:
        different = sorted(dict.fromkeys(chain.from_iterable(pieces for _, pieces in parts)), key=lambda p: p[-1].isspace())
        place, found = dict(zip(different, range(len(different)))), both.align(different)
        for summary, pieces in parts:
            summary.add(found, list(map(place.__getitem__, pieces)))


def align_tokenizers(docs: DataFrame, key: str, text: str, tokenizer_a: str, model_b: str) -> DataFrame:
    """How the tokens of A and B correspond in every text, and in the whole corpus.

    ``tokenizer_a`` is the definition file of a byte-level tokenizer, which
    gets each text after a space; ``model_b`` that of a sentence-piece model,
    which adds the space itself. Special tokens in texts are plain text.

    Returns (key, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256) per row: the tokens of each, the groups, the linked token
    pairs, those whose ids are linked in as many documents as any pair of
    their A id, and the sum of these document counts over all links. Null and
    empty texts, and those that one tokenizer can't give back byte by byte,
    have zeros and an empty checksum. Every row is a document of its own,
    also if its key is null or repeated.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "token_alignment")
    with open(tokenizer_a, encoding="utf-8") as a, open(model_b, "rb") as b:
        definitions = spark.sparkContext.broadcast((a.read(), b.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(*definitions.value)
        for batch in batches:
            found = summaries(batch.column("text").to_pylist(), both)
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                rows = list(islice(found, part.num_rows))
                plain = [pa.array(column) for column in list(zip(*rows))[:5]]
                lists = []
                for place in (5, 6):
                    bounds = np.cumsum([0, *(len(row[place]) for row in rows)])
                    lists.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate([row[place] for row in rows]))))
                columns = [part.column("row"), part.column("key"), *plain, *lists]
                yield pa.RecordBatch.from_arrays(columns, names=["row", "key", *(c.split()[0] for c in SUMMARY.split(", "))])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    aligned = materialize(rows.mapInArrow(align, f"row long, key {kind}, {SUMMARY}"), f"{run}/aligned")

    linked = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    linked = linked.select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    counts = materialize(linked.groupBy("pair").agg(F.count("row").alias("documents")), f"{run}/pair_counts")
    id_a = F.shiftright("pair", 32)
    # At most one row per id of A's vocabulary.
    most = counts.groupBy(id_a.alias("id_a")).agg(F.max("documents").alias("most"))
    rated = counts.join(F.broadcast(most), id_a == F.col("id_a")).select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))
    total = counts.agg(F.sum("documents")).first()[0] or 0
    frequent = F.col("documents") > total / FREQUENT_PAIRS
    # Frequent pairs, whose number is bounded, meet their links by broadcast; only the rest is shuffled.
    often = F.broadcast(materialize(rated.where(frequent), f"{run}/frequent_pairs"))
    seldom = linked.join(often, "pair", "left_anti").join(rated.where(~frequent), "pair")
    sums = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum")]
    parts = linked.join(often, "pair").groupBy("row").agg(*sums).union(seldom.groupBy("row").agg(*sums))
    totals = parts.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return aligned.drop("pairs", "times").join(totals, "row", "left").select(
        F.col("key").alias(key), "n_a", "n_b", "n_groups", "n_links", zero("n_best"), zero("count_sum"), "groups_sha256"
    )
