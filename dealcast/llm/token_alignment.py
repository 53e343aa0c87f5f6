"""Align the tokens of two tokenizers over whole texts, and count which ids go together.

Where tokens of both tokenizers end at the same byte, a group of tokens closes. Short texts
are aligned word by word, each different word once a batch. Long texts are cut into byte
ranges that any task can take: each tokenizer is cut where it starts a new token anyway,
so the two cuts may differ, and a range yields a fragment: tokens before its first common
end, closed groups, tokens after its last one. Joining neighbouring fragments closes the
groups between them. As that is associative, a tree of small joins composes a text.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealcast.llm.common import id_and_text, staged
from dealcast.llm.token_counts import WORD_PATTERN, merge_ranks

SPACE = "▁"
BETWEEN_WORDS = re.compile(r"(?<=\S)(?= \S)")
SPACES_TOGETHER = re.compile(r"^\s|\s$| \s|\s ")
# Where each tokenizer starts a new token, whatever comes before.
BYTE_LEVEL_START = re.compile(r"(?<=\S)(?= \S)|(?<=[A-Za-z0-9])(?=[,.;:!?)])")
PIECE_START = re.compile(r"(?<=\S)(?= \S)|(?<=[^\s])(?=\n)")
JOINED_AT_ONCE = 16
WORDS_AT_ONCE = 1024
MOST_BROADCAST = 1 << 18

LINKS = "link_a array<int>, link_b array<int>, times array<int>"
PART_SCHEMA = f"row_no long, at long, n_a long, n_b long, n_groups long, n_links long, groups string, {LINKS}"
OPEN_PARTS = ("head_a", "head_b", "tail_a", "tail_b")
FRAGMENT_SCHEMA = f"{PART_SCHEMA}, doc_id long, node long, ok boolean, closed boolean, " + ", ".join(f"{c} array<long>" for c in OPEN_PARTS)
WHOLE_SCHEMA = f"row_no long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, {LINKS}"


TYPES = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "array<int>": pa.list_(pa.int32()), "array<long>": pa.list_(pa.int64())}


def _arrow(schema: str) -> pa.Schema:
    return pa.schema([(name, TYPES[kind]) for name, kind in map(str.split, schema.split(", "))])


class Tokens(NamedTuple):
    """Ids of neighbouring tokens with the bytes where they start and end."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def between(self, start: int, end: int) -> Tokens:
        own = (self.starts >= start) & (self.ends <= end)
        return Tokens(*(v[own] for v in self))

    def packed(self) -> list[int]:
        return np.concatenate(self).tolist()

    def then(self, other: Tokens) -> Tokens:
        return Tokens(*(np.concatenate(v) for v in zip(self, other, strict=True)))


def unpacked(values: list[int] | None) -> Tokens:
    return Tokens(*np.array(values or [], np.int64).reshape(3, -1))


class Pair:
    """Two tokenizers: a byte-level BPE file and a SentencePiece model whose pieces don't cross words."""

    def __init__(self, byte_level_file: str, piece_file: str):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        with open(byte_level_file, encoding="utf-8") as f:
            ranks = merge_ranks(json.load(f))
        if ranks is None:
            raise ValueError("the first tokenizer must be a byte-level BPE file")
        self.a = tiktoken.Encoding(os.path.basename(byte_level_file), pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.sizes_a = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes_a[list(ranks.values())] = [len(token) for token in ranks]
        self.b = sp = SentencePieceProcessor(model_file=piece_file)
        names = [sp.id_to_piece(i) for i in range(sp.get_piece_size())]
        if any(re.search(f"[^{SPACE}]{SPACE}|\n", name) for name in names):
            raise ValueError("pieces of the second tokenizer may not cross words or lines")
        self.bytes_b = [bytes([int(n[3:5], 16)]) if sp.is_byte(i) else n.replace(SPACE, " ").encode() for i, n in enumerate(names)]
        self.sizes_b = np.array(list(map(len, self.bytes_b)), np.int64)
        self.names = list(map(str, range(max(len(self.sizes_a), len(names)))))

    def encode(self, words: list[str]) -> tuple[list[int], list[int], bool]:
        """Ids of both for the words, each behind a space, and whether B's give all bytes back."""
        text = " ".join(words)
        ids = self.b.encode(text)
        return self.a.encode_ordinary(" " + text), ids, b"".join(map(self.bytes_b.__getitem__, ids)) == b" " + text.encode()

    def encode_words(self, words: list[str]) -> tuple[list[int], list[int], list[bool]]:
        """As ``encode``, without the ids of words that B changes, and which words it keeps.

        Many words are encoded as one text, since both start anew at each. Words with
        white space at their ends stay alone, as they could grow together.
        """
        ids_a, ids_b, valid = [], [], []
        alone = [i for i, w in enumerate(words) if w[0].isspace() or w[-1].isspace()]
        starts = sorted({*range(0, len(words), WORDS_AT_ONCE), *alone, *(i + 1 for i in alone if i + 1 < len(words))})
        for start, end in zip(starts, [*starts[1:], len(words)], strict=True):
            together = [words[start:end]]
            while together:
                own = together.pop()
                a, b, ok = self.encode(own)
                if not ok and len(own) > 1:
                    together += [own[len(own) // 2 :], own[: len(own) // 2]]
                    continue
                valid += [ok] * len(own)
                if ok:
                    ids_a += a
                    ids_b += b
        return ids_a, ids_b, valid

    def tokens(self, ids: list[int], sizes: np.ndarray, start: int) -> Tokens:
        ids = np.array(ids, np.int64)
        ends = start + np.cumsum(sizes[ids])
        return Tokens(ids, ends - sizes[ids], ends)

    def groups(self, a: Tokens, b: Tokens) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Ends and texts of the groups of tokens that start and end together; ids of all links, and where their A token ends."""
        ends = np.intersect1d(a.ends, b.ends, assume_unique=True)
        name = self.names.__getitem__
        names_a, names_b = list(map(name, a.ids.tolist())), list(map(name, b.ids.tolist()))
        texts, i, j = [], 0, 0
        for to_a, to_b in zip(np.searchsorted(a.ends, ends, "right").tolist(), np.searchsorted(b.ends, ends, "right").tolist(), strict=True):
            own_a = names_a[i] if to_a == i + 1 else ",".join(names_a[i:to_a])
            texts.append(f"{own_a}|{names_b[j]}" if to_b == j + 1 else f"{own_a}|{','.join(names_b[j:to_b])}")
            i, j = to_a, to_b
        first = np.searchsorted(b.ends, a.starts, "right")
        n = np.searchsorted(b.starts, a.ends, "left") - first
        of_b = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)
        return ends, texts, np.repeat(a.ids, n), b.ids[of_b], np.repeat(a.ends, n)


@lru_cache(maxsize=1)
def loaded(byte_level_file: str, piece_file: str) -> Pair:
    """The tokenizers of two files, read once a Python process."""
    return Pair(byte_level_file, piece_file)


def _arrays(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Slices of ``values`` between neighbouring ``bounds`` as lists."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, pa.int32()))


def _words(text: str) -> list[str]:
    """``text`` behind a space, cut before every single space between visible characters; without those spaces."""
    if SPACES_TOGETHER.search(text) is None:
        return text.split(" ")
    return [unit[1:] for unit in BETWEEN_WORDS.split(" " + text)]


def _whole_texts(pair: Pair, texts: list[str]) -> dict[str, pa.Array]:
    """Columns of WHOLE_SCHEMA from ``n_a`` on for texts that are aligned at once."""
    number: dict[str, int] = defaultdict(count().__next__)
    own = [list(map(number.__getitem__, _words(t))) if t else [] for t in texts]
    words = list(number)
    ids_a, ids_b, valid = pair.encode_words(words)
    n_texts, n_words = len(texts), len(words)
    good = np.array(valid, bool)

    # All words in a row: groups and links stay within words, since both tokenizers start anew at each.
    a = pair.tokens(ids_a, pair.sizes_a, 0)
    b = pair.tokens(ids_b, pair.sizes_b, 0)
    ends, group_texts, link_a, link_b, link_at = pair.groups(a, b)
    word_ends = np.cumsum(np.where(good, [len(w.encode()) + 1 for w in words], 0))
    n_a, n_b = (np.diff(np.searchsorted(side.ends, word_ends, "right"), prepend=0) for side in (a, b))
    group_bounds = np.append(0, np.searchsorted(ends, word_ends, "right"))
    bounds = group_bounds.tolist()
    word_texts = [";".join(group_texts[i:j]) for i, j in zip(bounds, bounds[1:], strict=False)]
    link_bounds = np.append(0, np.searchsorted(link_at, word_ends, "right"))
    n_links = np.diff(link_bounds)

    sizes = np.array(list(map(len, own)), np.int64)
    flat, of_text = np.fromiter((w for ws in own for w in ws), np.int64, sizes.sum()), np.repeat(np.arange(n_texts), sizes)
    broken = np.zeros(n_texts, bool)
    broken[of_text[~good[flat]]] = True
    kept = ~broken[of_text]
    flat, of_text = flat[kept], of_text[kept]
    total = lambda v: pa.array(np.bincount(of_text, v[flat], n_texts).astype(np.int64))
    shas = [
        hashlib.sha256(";".join(map(word_texts.__getitem__, ws)).encode()).hexdigest() if ws and not bad else ""
        for ws, bad in zip(own, broken.tolist(), strict=True)
    ]

    # Links of each text: those of its different words, times how often the words occur, then summed by pair of ids.
    pairs, pair_no = np.unique((link_a << 32) | link_b, return_inverse=True)
    seen, times = np.unique(of_text * max(n_words, 1) + flat, return_counts=True)
    text_no, word_no = np.divmod(seen, max(n_words, 1))
    n = n_links[word_no] if n_words else np.zeros(0, np.int64)
    at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(link_bounds[word_no], n)
    keys = np.repeat(text_no, n) * max(len(pairs), 1) + pair_no[at]
    order = np.argsort(keys, kind="stable")
    keys, times = keys[order], np.repeat(times, n)[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    sums = np.add.reduceat(times, first) if len(first) else times
    text_no, chosen = np.divmod(keys[first], max(len(pairs), 1))
    text_bounds = np.searchsorted(text_no, np.arange(n_texts + 1))
    return {
        "n_a": total(n_a),
        "n_b": total(n_b),
        "n_groups": total(np.diff(group_bounds)),
        "n_links": total(n_links),
        "groups_sha256": pa.array(shas, pa.string()),
        "link_a": _arrays(pairs[chosen] >> 32, text_bounds),
        "link_b": _arrays(pairs[chosen] & 0xFFFFFFFF, text_bounds),
        "times": _arrays(sums, text_bounds),
    }


def _ranges(text: str, size: int) -> Iterator[dict]:
    """``text`` behind a space in ranges of about ``size`` characters, cut for each tokenizer where it starts a token."""
    text = " " + text
    ends = {"a": 0, "b": 0}
    froms = {"a": 0, "b": 0}
    for node, border in enumerate(range(size, len(text) + size, size)):
        out = {"node": node}
        for side, start in (("a", BYTE_LEVEL_START), ("b", PIECE_START)):
            end = ends[side]
            if end < border:
                found = start.search(text, border) if border < len(text) else None
                ends[side] = found.start() if found else len(text)
            part = text[end : ends[side]]
            out |= {f"text_{side}": part, f"from_{side}": froms[side]}
            froms[side] += len(part.encode())
        yield out


class Fragment:
    """Tokens before the first common end, those after the last one, and the groups that closed in between."""

    def __init__(self, closed: bool, head: tuple[Tokens, Tokens], tail: tuple[Tokens, Tokens]):
        self.closed, self.head, self.tail = closed, head, tail

    @staticmethod
    def of(a: Tokens, b: Tokens) -> tuple[Fragment, tuple[Tokens, Tokens] | None]:
        """The fragment of a run of tokens, and the tokens of its closed groups."""
        ends = np.intersect1d(a.ends, b.ends, assume_unique=True)
        none = unpacked(None)
        if not len(ends):
            return Fragment(False, (a, b), (none, none)), None
        first, last, far = ends[0], ends[-1], np.iinfo(np.int64).max
        parts = [(a.between(x, y), b.between(x, y)) for x, y in ((0, first), (first, last), (last, far))]
        return Fragment(True, parts[0], parts[2]), parts[1] if first < last else None

    def then(self, other: Fragment) -> tuple[Fragment, list[tuple[Tokens, Tokens]]]:
        """This fragment and its right neighbour as one, and the tokens of the groups that this closes."""
        left = self.tail if self.closed else self.head
        seam, middle = Fragment.of(*(x.then(y) for x, y in zip(left, other.head, strict=True)))
        done = [middle] if middle else []
        if self.closed and seam.closed:
            done = [seam.head, *done]
        tail = other.tail if other.closed else seam.tail if seam.closed else seam.head if self.closed else seam.tail
        return Fragment(self.closed or seam.closed, self.head if self.closed else seam.head, tail), done


NOTHING = {"n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups": "", "link_a": [], "link_b": [], "times": []}


def _part(pair: Pair, a: Tokens, b: Tokens) -> dict:
    """Columns of PART_SCHEMA for the tokens of closed groups."""
    _, texts, link_a, link_b, _ = pair.groups(a, b)
    pairs, times = np.unique((link_a << 32) | link_b, return_counts=True)
    return {
        "at": int(a.starts[0]),
        "n_a": len(a.ids),
        "n_b": len(b.ids),
        "n_groups": len(texts),
        "n_links": len(link_a),
        "groups": ";".join(texts),
        "link_a": (pairs >> 32).tolist(),
        "link_b": (pairs & 0xFFFFFFFF).tolist(),
        "times": times.tolist(),
    }


def _row(key: dict, fragment: Fragment) -> dict:
    parts = (t.packed() for side in (fragment.head, fragment.tail) for t in side)
    return key | NOTHING | {"closed": fragment.closed} | dict(zip(OPEN_PARTS, parts, strict=True))


def _long_texts(texts: DataFrame, files: tuple[str, str], size: int) -> DataFrame:
    """Parts of PART_SCHEMA of all long ``texts`` that both tokenizers give back, with ``doc_id``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_no, doc_id, text in zip(*(batch.column(c) for c in ("row_no", "doc_id", "text")), strict=True):
                key = {"row_no": row_no.as_py(), "doc_id": doc_id.as_py()}
                yield pa.RecordBatch.from_pylist([key | part for part in _ranges(text.as_py(), size)], schema=ranges)

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = loaded(*files)
        for batch in batches:
            rows = []
            for x in batch.to_pylist():
                key = {c: x[c] for c in ("row_no", "doc_id", "node")}
                text_b = x["text_b"]
                ids = pair.b.encode(text_b.removeprefix(" "))
                if text_b and text_b[0] != " ":
                    ids = ids[1:]  # the space that the model adds
                ok = b"".join(map(pair.bytes_b.__getitem__, ids)) == text_b.encode()
                a = pair.tokens(pair.a.encode_ordinary(x["text_a"]) if ok else [], pair.sizes_a, x["from_a"])
                b = pair.tokens(ids if ok else [], pair.sizes_b, x["from_b"])
                fragment, middle = Fragment.of(a, b)
                rows.append(_row(key | {"ok": ok}, fragment))
                if middle:
                    rows.append({"row_no": x["row_no"], "doc_id": x["doc_id"]} | _part(pair, *middle))
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    def join(table: pa.Table) -> pa.Table:
        pair, rows = loaded(*files), sorted(table.to_pylist(), key=lambda r: r["node"])
        own = [Fragment(r["closed"], *((unpacked(r[a]), unpacked(r[b])) for a, b in (OPEN_PARTS[:2], OPEN_PARTS[2:]))) for r in rows]
        key = {"row_no": rows[0]["row_no"], "doc_id": rows[0]["doc_id"]}
        ok, out, whole = all(r["ok"] for r in rows), [], own[0]
        for fragment in own[1:] if ok else []:
            whole, done = whole.then(fragment)
            out += [key | _part(pair, *tokens) for tokens in done]
        return pa.Table.from_pylist([_row(key | {"ok": ok, "node": rows[0]["node"] // JOINED_AT_ONCE}, whole), *out], schema=schema)

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The first group, which starts with the text."""
        pair = loaded(*files)
        for batch in batches:
            rows = [{"row_no": r["row_no"], "doc_id": r["doc_id"]} | _part(pair, unpacked(r["head_a"]), unpacked(r["head_b"])) for r in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    range_schema = "row_no long, doc_id long, node long, text_a string, from_a long, text_b string, from_b long"
    ranges, schema = _arrow(range_schema), _arrow(FRAGMENT_SCHEMA)
    # Numbered and cut in one write, so that the ranges of a row keep its number.
    numbered = texts.withColumn("row_no", -1 - F.monotonically_increasing_id())
    cuts = staged(numbered.mapInArrow(cut, range_schema), "alignment-ranges")
    level = staged(cuts.repartition("row_no", "node").mapInArrow(fragments, FRAGMENT_SCHEMA), "alignment-fragments")
    parts, nodes = level.where("node is null"), cuts.agg(F.max("node")).first()[0] or 0
    while nodes > 0:
        roots = level.where("node is not null").groupBy("row_no", F.expr(f"node div {JOINED_AT_ONCE}"))
        level = staged(roots.applyInArrow(join, FRAGMENT_SCHEMA), "alignment-fragments")
        parts, nodes = parts.union(level.where("node is null")), nodes // JOINED_AT_ONCE
    whole = level.where("node is not null and ok")
    parts = parts.join(whole.select("row_no"), "row_no", "left_semi").unionByName(whole.mapInArrow(close, FRAGMENT_SCHEMA))
    columns = [name.split()[0] for name in PART_SCHEMA.split(", ")]
    broken = level.where("node is not null and not ok").withColumn("at", F.lit(0).cast("long"))
    return staged(parts.unionByName(broken).select("doc_id", *columns), "alignment-parts")


def _composed(parts: DataFrame) -> DataFrame:
    """Rows of WHOLE_SCHEMA without links for the parts of long texts, which pass by in order."""

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, state = None, hashlib.sha256()
        counts = ("n_a", "n_b", "n_groups", "n_links")

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([row | {"groups_sha256": state.hexdigest() if row["n_a"] else ""}])

        for batch in batches:
            for part in batch.to_pylist():
                if row is None or part["row_no"] != row["row_no"]:
                    if row:
                        yield done()
                    row, state = {c: part[c] for c in ("row_no", "doc_id", *counts)}, hashlib.sha256(part["groups"].encode())
                else:
                    row |= {c: row[c] + part[c] for c in counts}
                    state.update(b";" + part["groups"].encode())
        if row:
            yield done()

    in_order = parts.drop("link_a", "link_b", "times").repartition("row_no").sortWithinPartitions("row_no", "at")
    return in_order.mapInArrow(compose, WHOLE_SCHEMA.removesuffix(f", {LINKS}"))


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str, range_chars: int = 1 << 15, batch_chars: int = 1 << 19) -> DataFrame:
    """How the tokens of two tokenizers go together in every row of ``docs``.

    ``byte_level_file`` (A) is a byte-level BPE file of the ``tokenizers`` library,
    ``piece_file`` (B) a SentencePiece model that puts a space before the text; both must be
    readable on every executor. A gets the text behind a space. Special tokens aren't added,
    and their strings inside texts are plain text.

    Returns ``doc_id``, ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs of tokens that
    share bytes), ``n_best`` (links whose pair of ids is the most frequent one of its B id),
    ``count_sum`` (sum over links of how often their pair occurs in ``docs``) and
    ``groups_sha256`` (of the groups, written ``a1,a2|b1;a3|b2,b3``). A text that is missing,
    empty, or that B doesn't give back unchanged has no tokens: all numbers are 0 and the
    digest is empty. Repeated rows count one by one; other columns are ignored.
    """
    files = (byte_level_file, piece_file)
    texts = id_and_text(docs).withColumn("doc_id", F.col("doc_id").cast("long"))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = loaded(*files)
        for batch in batches:
            sizes = np.cumsum([len(text.as_buffer()) for text in batch.column("text")]) // batch_chars
            for rows in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(sizes)) + 1):
                if len(rows):
                    own = batch.slice(int(rows[0]), len(rows))
                    columns = {c: own.column(c) for c in ("row_no", "doc_id")}
                    yield pa.RecordBatch.from_pydict(columns | _whole_texts(pair, own.column("text").to_pylist()))

    short = texts.where(F.length("text") <= range_chars).withColumn("row_no", F.monotonically_increasing_id())
    short = staged(short.mapInArrow(whole, WHOLE_SCHEMA), "alignment-texts")
    parts = _long_texts(texts.where(F.length("text") > range_chars), files, range_chars)
    totals = short.drop("link_a", "link_b", "times").unionByName(_composed(parts))

    of_rows = short.select("row_no", "link_a", "link_b", "times").unionByName(parts.select("row_no", "link_a", "link_b", "times"))
    links = of_rows.select("row_no", F.inline(F.arrays_zip("link_a", "link_b", "times")))
    counts = links.groupBy("link_a", "link_b").agg(F.sum("times").alias("together"))
    highest = F.max("together").over(Window.partitionBy("link_b"))
    counts = staged(counts.withColumn("best", (F.col("together") == highest).cast("long")), "alignment-counts")

    # Pairs with at least this share of all links are at most MOST_BROADCAST; the others are in few texts each.
    least = F.lit((counts.agg(F.sum("together")).first()[0] or 0) / MOST_BROADCAST)
    ids = ["link_a", "link_b"]
    frequent = F.broadcast(counts.where(F.col("together") >= least))
    rare = counts.where(F.col("together") < least)
    scored = links.join(frequent, ids).unionByName(links.join(frequent, ids, "left_anti").join(rare, ids).select(*ids, "row_no", "times", "together", "best"))
    sums = scored.select("row_no", (F.col("times") * F.col("best")).alias("n_best"), (F.col("times") * F.col("together")).alias("count_sum"))
    columns = [c for c in totals.columns if c != "row_no"]
    both = totals.select("row_no", F.struct(*columns).alias("own"), F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    both = both.unionByName(sums.withColumn("own", F.lit(None).cast(both.schema["own"].dataType)))
    result = both.groupBy("row_no").agg(F.max("own").alias("own"), F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return result.select("own.doc_id", "own.n_a", "own.n_b", "own.n_groups", "own.n_links", "n_best", "count_sum", "own.groups_sha256")
