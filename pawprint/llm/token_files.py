"""Token ids in seekable compressed files.

A file holds one Zstandard frame per document, so a reader decompresses only
the documents it wants. It ends in two skippable frames, which any Zstandard
reader passes over: the document keys as 64-bit integers, and a seek table in
the public seekable format, with each frame's compressed size, raw size and
checksum. Token ids are little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import re
import string
import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pawprint.sources.store import materialize

# Magic numbers of the public formats: skippable frames, seek table frame, seek table end.
KEYS_MAGIC, TABLE_MAGIC, END_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80
NULL_KEY = -(2**63)
# Pieces remembered between calls, and bytes of text encoded at once: more of them share more pieces.
KEPT_PIECES, TEXT_BYTES = 100_000, 1 << 25
BATCH_BYTES, BLOCK_BYTES = 1 << 22, 1 << 18
# A Latin word with the space before it.
PLAIN_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ſ]+")
# Kinds of ASCII bytes.
SPACE, GAP, LETTER, SIGN, DIGIT = 1, 2, 4, 8, 16
KINDS = np.zeros(256, np.uint8)
for kind, members in ((SPACE, " "), (GAP, "\t\n\v\f\r"), (LETTER, string.ascii_letters), (SIGN, string.punctuation), (DIGIT, string.digits)):
    KINDS[list(members.encode())] = kind
# Other white space, as its last two or three bytes.
WIDE_SPACES = [int.from_bytes(chr(c).encode()) for c in range(0x80, 0x3001) if chr(c).isspace()]


class Encoder:
    """Encodes many texts at once, each distinct piece of them only once.

    Byte-level tokenizers never join a token across certain places, such as
    before white space that follows a visible character, so the ids of a text
    are those of its pieces between such places. Texts with added tokens are
    encoded whole.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.spelling = {c: split(chr(c))[0][0] for c in range(0x20, 0x180) if PLAIN_WORD.fullmatch(chr(c) + "a")}

    def ids(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def encode(self, texts: pa.Array | list[str]) -> list[bytes]:
        texts = (texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())).cast(pa.large_string()).fill_null("")
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
        data = texts.buffers()[2]
        if not len(texts) or ends[0] == ends[-1]:
            return [b""] * len(texts)
        cut = _cuts(np.frombuffer(data, np.uint8)[ends[0] : ends[-1]])
        for token in self.added:
            for i in np.flatnonzero(pc.match_substring(texts, token)):
                cut[slice(*ends[i : i + 2] - ends[0])] = False
        cut[ends[:-1][ends[:-1] < ends[-1]] - ends[0]] = True
        cuts = np.append(np.flatnonzero(cut) + ends[0], ends[-1])
        firsts = np.searchsorted(cuts, ends)
        pieces = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts), data]).dictionary_encode()
        del cut, cuts
        if len(self.known) >= KEPT_PIECES:
            self.known = {}
        ids = pa.array([self.known.get(p) or self._learn(p) for p in pieces.dictionary.to_pylist()], pa.large_binary())
        joined = ids.take(pieces.indices)
        places = np.frombuffer(joined.buffers()[1], np.int64)[firsts].tolist()
        raw = memoryview(joined.buffers()[2])
        return [bytes(raw[start:end]) for start, end in pairwise(places)]

    def _learn(self, piece: str) -> bytes:
        """Ids of a new piece; the vocabulary spells the bytes of a word as printable characters."""
        if PLAIN_WORD.fullmatch(piece) and not any(token in piece for token in self.added):
            ids = _packed([token.id for token in self.tokenizer.model.tokenize(piece.translate(self.spelling))])
        else:
            ids = self.ids(piece)
        # Frequent pieces come first, and a worker that waits for its next task holds little.
        if len(self.known) < KEPT_PIECES:
            self.known[piece] = ids
        return ids


def _cuts(text: np.ndarray) -> np.ndarray:
    """Before which bytes of some UTF-8 text no token goes on, as far as that is plain to see."""
    cut = np.empty(len(text), bool)
    for at in range(0, len(text), BLOCK_BYTES):
        # No cut depends on more than the four bytes before it.
        lead = min(at, 4)
        cut[at : at + BLOCK_BYTES] = _block_cuts(text[at - lead : at + BLOCK_BYTES])[lead:]
    return cut


def _block_cuts(text: np.ndarray) -> np.ndarray:
    kinds, cut = KINDS[text], np.zeros(len(text), bool)
    before, after = kinds[:-1], kinds[1:]
    # White space after anything visible, and signs after letters.
    cut[1:] = (after & (SPACE | GAP) != 0) & ((before & (LETTER | SIGN | DIGIT) != 0) | (text[:-1] >= 0x80))
    cut[1:] |= (after == SIGN) & (before == LETTER)
    wide = np.flatnonzero(cut[1:] & (text[:-1] >= 0x80)) + 1
    last = [text[np.maximum(wide - back, 0)].astype(np.int64) << 8 * (back - 1) for back in (1, 2, 3)]
    cut[wide[np.isin(last[0] | last[1], WIDE_SPACES) | np.isin(sum(last), WIDE_SPACES)]] = False
    # Anything visible after a single line break or tab.
    cut[1:] |= cut[:-1] & (before == GAP) & (after & (LETTER | SIGN | DIGIT) != 0)
    return cut


def _packed(ids: list[int]) -> bytes:
    return _layout(len(ids)).pack(*ids)


@lru_cache(maxsize=64)
def _layout(count: int) -> struct.Struct:
    return struct.Struct(f"<{count}I")


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """The worker's encoder, kept between tasks."""
    return Encoder(definition)


def checksum(raw: bytes) -> int:
    return xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF


def write_file(path: str, documents: Iterable[tuple[int | None, bytes, int, int]]) -> tuple[int, int]:
    """Write (key, frame, raw size, checksum) rows; returns how many documents and tokens."""
    system, name = fs.FileSystem.from_uri(path)
    keys, table, tokens = [], [], 0
    system.create_dir(name.rpartition("/")[0], recursive=True)
    with system.open_output_stream(name, compression=None) as out:
        for key, frame, size, check in documents:
            out.write(frame)
            keys.append(NULL_KEY if key is None else key)
            table.append((len(frame), size, check))
            tokens += size // 4
        packed = np.array(keys, "<i8").tobytes()
        out.write(struct.pack("<II", KEYS_MAGIC, len(packed)) + packed)
        packed = np.array(table, "<u4").tobytes() + struct.pack("<IBI", len(table), HAS_CHECKSUMS, END_MAGIC)
        out.write(struct.pack("<II", TABLE_MAGIC, len(packed)) + packed)
    return len(keys), tokens


def read_file(path: str, wanted: set[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """(key, ids before it in the file, raw ids) of the wanted documents, or of all.

    Only the frames of wanted documents are read. A damaged frame raises ValueError.
    """
    system, name = fs.FileSystem.from_uri(path)
    with system.open_input_file(name) as file:
        end = file.size()
        count, _, magic = struct.unpack("<IBI", file.read_at(9, end - 9))
        if magic != END_MAGIC:
            raise ValueError(f"{path} doesn't end in a seek table")
        table = np.frombuffer(file.read_at(12 * count, end - 9 - 12 * count), "<u4").reshape(-1, 3).astype(np.int64)
        keys = np.frombuffer(file.read_at(8 * count, end - 17 - 20 * count), "<i8")
        places = np.cumsum(table[:, 0]) - table[:, 0]
        before = (np.cumsum(table[:, 1]) - table[:, 1]) // 4
        reader = zstandard.ZstdDecompressor()
        for i in range(count) if wanted is None else np.flatnonzero(np.isin(keys, list(wanted))):
            raw = reader.decompress(file.read_at(int(table[i, 0]), int(places[i])), max_output_size=int(table[i, 1]))
            if len(raw) != table[i, 1] or checksum(raw) != table[i, 2]:
                raise ValueError(f"frame {i} of {path} is damaged")
            yield None if keys[i] == NULL_KEY else int(keys[i]), int(before[i]), raw


def write_token_files(
    docs: DataFrame, key: str, text: str, tokenizer_file: str, folder: str, end_id: int = 0, files: int | None = None
) -> DataFrame:
    """Encode every text and write the ids to ``files`` files in ascending order of ``key``.

    Returns the manifest (file, path, documents, tokens), stored in the same
    folder. ``key`` is an integer; null keys come first, equal keys lie next
    to each other. A null text is an empty one. Every document ends with
    ``end_id``. The folder must be one that all executors share. A file's
    name is new for every attempt, and only the manifest tells which count,
    so repeated tasks do no harm.
    """
    spark = docs.sparkSession
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    with open(tokenizer_file, encoding="utf-8") as source:
        definition = spark.sparkContext.broadcast(source.read())
    numbered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    cuts = numbered.agg(F.percentile_approx("key", [i / files for i in range(1, files)] or [0.5], 100 * files)).first()[0]
    bounds, end = np.array(cuts if cuts and files > 1 else [], np.int64), _packed([end_id])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pack = encoder(definition.value), zstandard.ZstdCompressor(level=1, write_checksum=True)
        for batch in batches:
            place = np.searchsorted(bounds, batch.column(0).fill_null(NULL_KEY).to_numpy(), side="left").astype(np.int32)
            part = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(), dtype=np.int64) // TEXT_BYTES
            for start, stop in pairwise([0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]):
                rows = [ids + end for ids in words.encode(batch.column(1)[start:stop])]
                columns = [pa.array(place[start:stop]), batch.column(0)[start:stop]]
                columns += [pa.array([pack.compress(r) for r in rows], pa.binary()), pa.array([len(r) for r in rows], pa.int64())]
                columns += [pa.array([checksum(r) for r in rows], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["file", "key", "frame", "size", "checksum"])

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for file, group in groupby(rows, key=lambda row: row[0]):
            path = f"{folder}/{file:05d}-{uuid.uuid4().hex}.zst"
            written = write_file(path, (row[1:] for row in group))
            columns = [pa.array([value]) for value in (file, path, *written)]
            yield pa.RecordBatch.from_arrays(columns, names=["file", "path", "documents", "tokens"])

    frames = numbered.mapInArrow(encode, "file int, key long, frame binary, size long, checksum long")
    ordered = frames.repartitionById(files, F.col("file")).sortWithinPartitions("file", "key", "checksum")
    return materialize(ordered.mapInArrow(store, "file long, path string, documents long, tokens long"), f"{folder}/manifest")


def read_token_files(manifest: DataFrame, key: str = "key") -> DataFrame:
    """(key, start, ids) of every document in the files of a manifest.

    ``start`` counts the ids of all documents before it, over all files;
    ``ids`` are the raw little-endian bytes.
    """
    # One row per file.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                rows, size = [], 0
                for found, before_it, raw in read_file(path):
                    rows.append((found, start + before_it, raw))
                    size += len(raw)
                    if size > BATCH_BYTES:
                        yield _documents(rows)
                        rows, size = [], 0
                yield _documents(rows)

    spread = files.repartition(max(1, manifest.count()), "path")
    return spread.mapInArrow(read, "key long, start long, ids binary").withColumnRenamed("key", key)


def _documents(rows: list[tuple[int | None, int, bytes]]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.binary())
    columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
    return pa.RecordBatch.from_arrays(columns, names=["key", "start", "ids"])
