"""Alignment of two tokenizers against a plain version that encodes whole texts with both libraries."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dealcast.llm import token_alignment
from dealcast.llm.token_counts import byte_characters

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_alignment(rows: list[tuple]) -> list[tuple]:
    a, b, byte = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1]), byte_characters()
    a.encode_special_tokens = True
    texts, together = [], Counter()
    for doc_id, text, *_ in rows:
        both = []
        if text:
            own = a.encode(" " + text, add_special_tokens=False)
            both.append([(i, bytes(byte[c] for c in t)) for i, t in zip(own.ids, own.tokens, strict=True)])
            pieces = [(i, b.id_to_piece(i)) for i in b.encode(text)]
            both.append([(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces])
        if not text or any(b"".join(t for _, t in side) != (" " + text).encode() for side in both):
            texts.append((doc_id, 0, 0, [], []))
            continue
        spans = []
        for side in both:
            at, out = 0, []
            for i, t in side:
                out.append((i, at, at + len(t)))
                at += len(t)
            spans.append(out)
        groups, x, y = [], 0, 0
        for end in sorted({s[2] for s in spans[0]} & {s[2] for s in spans[1]}):
            own = []
            for side, start in zip(spans, (x, y), strict=True):
                stop = start
                while stop < len(side) and side[stop][2] <= end:
                    stop += 1
                own.append(side[start:stop])
            x, y = x + len(own[0]), y + len(own[1])
            groups.append(own)
        links = [(i[0], j[0]) for g in groups for i in g[0] for j in g[1] if i[1] < j[2] and j[1] < i[2]]
        together.update(links)
        texts.append((doc_id, len(spans[0]), len(spans[1]), groups, links))
    highest: dict[int, int] = {}
    for (_, j), n in together.items():
        highest[j] = max(n, highest.get(j, 0))
    names = lambda side: ",".join(str(t[0]) for t in side)
    return sorted(
        (doc_id, n_a, n_b, len(groups), len(links), sum(together[x] == highest[x[1]] for x in links), sum(together[x] for x in links),
         hashlib.sha256(";".join(f"{names(g[0])}|{names(g[1])}" for g in groups).encode()).hexdigest() if n_a else "")
        for doc_id, n_a, n_b, groups, links in texts
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts with odd characters and white space, some long, some that the second tokenizer changes."""
    pick = random.Random(8)
    parts = ["the", "éclair", "don't", "1234", "😀", "\n", " ", "  ", "\t", "\xa0", ",", "...", "<|endoftext|>", "</s>", "字漢字", "Straße,", "naïve.", "\x1f", "\r\n"]
    def mixed(n: int) -> str:
        return "".join(pick.choice(parts) + pick.choice(["", " ", " "]) for _ in range(n))
    texts = [mixed(pick.randint(1, 60)) for _ in range(150)] + [mixed(3000), "a" * 5000, "x,y" * 2000, "word " * 2000, "a\nb\n" * 1000]
    texts += [None, "", " ", "\n", "a▁b", "plain ▁" + mixed(500), "\x00", "same text", "same text"]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    return rows + rows[:5]


@pytest.mark.parametrize("range_chars", [1 << 15, 40])
def test_alignment_matches_the_libraries(spark, rows, range_chars):
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string, times int").repartition(5)
    got = token_alignment.align_tokens(docs, *FILES, range_chars=range_chars, batch_chars=5000)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    for own, want in zip(sorted(map(tuple, got.collect())), plain_alignment(rows), strict=True):
        assert own == want


def test_no_documents(spark):
    assert token_alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *FILES).count() == 0
