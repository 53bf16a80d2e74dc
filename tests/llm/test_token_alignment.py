"""Token alignment against both tokenizers and a plain search for common boundaries."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pawprint.llm import token_alignment

# Made-up scraps: white space of all kinds, special tokens as text, signs that one tokenizer can't give back.
SCRAPS = [" ", "  ", "\n", "\t", "\r\n", ";", "}", "'s", "the", "cat", "é", "日本", "▁", "<|endoftext|>", "<s>", "12", "\x1c", "\xa0", "ﬁ", "!!"]


@pytest.fixture(scope="module")
def files() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


class Plain:
    """Whole texts by both libraries, cut wherever tokens of both end."""

    def __init__(self, files: tuple[str, str]) -> None:
        self.a, self.b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
        self.a.encode_special_tokens = True
        self.value = token_alignment.byte_values()

    def bytes_b(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def groups(self, text: str | None) -> list[tuple[list[int], list[int]]]:
        if not text:
            return []
        ids = [self.a.encode(" " + text, add_special_tokens=False).ids, self.b.encode(text)]
        raw = [[bytes(self.value[c] for c in self.a.id_to_token(i)) for i in ids[0]], [self.bytes_b(i) for i in ids[1]]]
        if any(b"".join(r) != f" {text}".encode() for r in raw):
            return []
        out, at, ends = [([], [])], [0, 0], [0, 0]
        while at[0] < len(ids[0]) or at[1] < len(ids[1]):
            side = int(ends[1] < ends[0])
            out[-1][side].append(ids[side][at[side]])
            ends[side] += len(raw[side][at[side]])
            at[side] += 1
            if ends[0] == ends[1]:
                out.append(([], []))
        return out[:-1]


def test_random_texts_align_like_whole_texts(files):
    both, plain, pick = token_alignment.Aligner(open(files[0], encoding="utf-8").read(), open(files[1], "rb").read()), Plain(files), random.Random(3)
    texts = ["".join(pick.choices(SCRAPS, k=pick.randint(0, 12))) for _ in range(4000)]
    for block_chars in (40, 10**6):
        for text, row in zip(texts, token_alignment.summaries(texts, both, block_chars), strict=True):
            groups = plain.groups(text)
            written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
            mark = hashlib.sha256(written.encode()).hexdigest() if groups else ""
            sizes = [sum(len(g[side]) for g in groups) for side in (0, 1)]
            assert row[:5] == (*sizes, len(groups), sum(len(a) * len(b) for a, b in groups), mark), repr(text)


@pytest.mark.parametrize("frequent", [1 << 18, 20])
def test_document_counts_of_links_equal_brute_force(spark, files, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    texts = ["the cat sat on the mat", "unbelievable cats, 日本 catfish", None, "", "x▁y", "the cat", "the cat", "tokenisation " * 50]
    plain, linked, count = Plain(files), [], Counter()
    for text in texts:
        linked.append(Counter((a, b) for x, y in plain.groups(text) for a in x for b in y))
        count.update(linked[-1].keys())
    most = defaultdict(int)
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "id long, text string, row string")
    found = token_alignment.align_tokenizers(rows, "id", "text", *files).collect()
    assert len(found) == len(texts)
    for row in found:
        links = linked[row.id]
        assert row.n_links == sum(links.values())
        assert row.n_best == sum(n for pair, n in links.items() if count[pair] == most[pair[0]])
        assert row.count_sum == sum(n * count[pair] for pair, n in links.items())
    assert token_alignment.align_tokenizers(rows.limit(0), "id", "text", *files).count() == 0


def test_very_long_texts_and_long_words(spark, files):
    text = "long words " * 100_000 + "a1" * 300_000
    rows = spark.createDataFrame([(1, text), (None, "short")], "id long, text string")
    found = {r.id: r for r in token_alignment.align_tokenizers(rows, "id", "text", *files).collect()}
    assert found[1].n_groups > 200_000 and found[None].n_groups == 1
