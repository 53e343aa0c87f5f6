"""SentencePiece encoding and decoding of whole texts, many words at a time.

Texts are cut into words that no piece of the model crosses. Each task encodes the
different words of a batch together: words of equal length form a matrix whose rows
advance in step, and hashes of substrings are looked up in the sorted hashes of all
pieces. Unigram models take the best path (Viterbi); BPE models join the pair with
the best score, leftmost first, until none is left, as these models define it.

Scores of a unigram path are added up within each word, while the sentencepiece library
adds them over the whole text. Where two paths of a word score the same, rounding may
make the library take the other one; both give the same text.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dealcast.llm.common import id_and_text

SPACE = "▁"
BASE = np.uint64(0x9E3779B97F4A7C15)
NONE = np.float32(-np.inf)
UNIGRAM, BPE = 1, 2
LONG_WORD = 512
# Characters of different words that are encoded together.
CELLS = 1 << 18

ENCODED_SCHEMA = "doc_id long, n_pieces long, pieces array<int>, lossless boolean"


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbers and values of the fields of a protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
        else:
            size = {1: 8, 5: 4}.get(kind) or varint()
            yield number, data[at : at + size]
            at += size


def model_type(proto: bytes) -> int:
    """1: unigram, 2: BPE. Field 3 of the trainer's settings, which are field 2 of the model."""
    trainer = next((value for number, value in _fields(proto) if number == 2), b"")
    return next((value for number, value in _fields(trainer) if number == 3), UNIGRAM)


class PieceCodec:
    """Encodes and decodes with the pieces and scores of one model file."""

    def __init__(self, model: str | bytes, remembered: int = 1 << 17):
        from sentencepiece import SentencePieceProcessor

        kind = {"model_proto": model} if isinstance(model, bytes) else {"model_file": os.fspath(model)}
        self.sp = sp = SentencePieceProcessor(**kind)
        self.type = model_type(sp.serialized_model_proto())
        if self.type not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models are supported")
        ids = range(sp.get_piece_size())
        self.plain = [i for i in ids if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
        names = {i: sp.id_to_piece(i) for i in self.plain}
        hashes = np.array([self._hashes([names[i]])[0, -1] for i in self.plain], np.uint64)
        order = np.argsort(hashes)
        self.keys = hashes[order]
        if len(self.keys) and (self.keys[1:] == self.keys[:-1]).any():
            raise ValueError("two pieces have the same hash")
        self.ids = np.array(self.plain, np.int32)[order]
        self.scores = np.array([sp.get_score(int(i)) for i in self.ids], np.float32)
        self.longest = max(map(len, names.values()), default=1)
        self.unknown_score = np.float32(min(self.scores, default=0) - 10)
        self.unknown = sp.unk_id()
        self.byte_ids = [i for i in ids if sp.is_byte(i)]
        crossing = any(re.search(f"[^{SPACE}]{SPACE}", name) for name in names.values())
        self.words = re.compile("(?s).+" if crossing else f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
        self.bytes = [
            bytes([int(sp.id_to_piece(i)[3:5], 16)]) if sp.is_byte(i) else names.get(i, " ⁇ " if i == self.unknown else "").encode()
            for i in ids
        ]
        self.remembered = remembered
        # Pieces of words as bytes of 32-bit numbers, which join fast and stay small.
        self.known: dict[str, bytes] = {}

    def _hashes(self, words: list[str]) -> np.ndarray:
        """Hashes of all prefixes of words of one length: a row for each word."""
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), -1)
        out = np.zeros((len(words), codes.shape[1] + 1), np.uint64)
        for i in range(codes.shape[1]):
            out[:, i + 1] = out[:, i] * BASE + codes[:, i] + np.uint64(1)
        return out

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the pieces with these hashes, and which of them exist."""
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return at, self.keys[at] == hashes

    def _best_paths(self, prefix: np.ndarray, powers: np.ndarray) -> np.ndarray:
        """Viterbi: for each word the end of the piece that starts at each place of its best path, else 0."""
        n, length = prefix.shape[0], prefix.shape[1] - 1
        best, back = np.full((n, length + 1), NONE), np.zeros((n, length + 1), np.int32)
        best[:, 0] = 0
        for end in range(1, length + 1):
            starts = np.arange(max(0, end - self.longest), end)
            at, found = self._find(prefix[:, end, None] - prefix[:, starts] * powers[end - starts])
            scores = np.where(found, self.scores[at], NONE)
            scores[:, -1] = np.where(found[:, -1], scores[:, -1], self.unknown_score)
            scores += best[:, starts]
            chosen = scores.argmax(axis=1)
            best[:, end], back[:, end] = scores[np.arange(n), chosen], starts[chosen]
        ends, at = np.zeros((n, length), np.int32), np.full(n, length)
        rows = np.arange(n)
        while len(rows):
            before = back[rows, at]
            ends[rows, before] = at
            rows, at = rows[before > 0], before[before > 0]
        return ends

    def _joined_pairs(self, prefix: np.ndarray, powers: np.ndarray) -> np.ndarray:
        """BPE: for each word the end of the piece that starts at each place, 0 where none starts."""
        n, length = prefix.shape[0], prefix.shape[1] - 1
        ends = np.tile(np.arange(1, length + 2, dtype=np.int32), (n, 1))
        before = np.tile(np.arange(-1, length, dtype=np.int32), (n, 1))

        def joined(rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
            """Score of joining the piece at each start with the next one."""
            middle = ends[rows, starts]
            stop = np.where(middle < length, ends[rows, np.minimum(middle, length)], 0)
            at, found = self._find(prefix[rows, stop] - prefix[rows, starts] * powers[np.maximum(stop - starts, 0)])
            return np.where(found & (stop > 0), self.scores[at], NONE)

        rows = np.arange(n)
        scores = np.stack([joined(rows, np.full(n, i)) for i in range(length)], axis=1)
        while len(rows):
            chosen = scores[rows].argmax(axis=1)
            open_ = scores[rows, chosen] > NONE
            rows, chosen = rows[open_], chosen[open_]
            middle = ends[rows, chosen]
            stop = ends[rows, middle]
            ends[rows, chosen], before[rows, stop] = stop, chosen
            ends[rows, middle], scores[rows, middle] = 0, NONE
            scores[rows, chosen] = joined(rows, chosen)
            left = before[rows, chosen]
            has_left = left >= 0
            scores[rows[has_left], left[has_left]] = joined(rows[has_left], left[has_left])
        return ends[:, :length]

    def _joined_long(self, prefix: np.ndarray, powers: np.ndarray) -> np.ndarray:
        """As ``_joined_pairs`` for one long word, with a heap in place of a search for each pair."""
        length = prefix.shape[1] - 1
        ends, before = list(range(1, length + 2)), list(range(-1, length))
        pairs: list[tuple[float, int, int]] = []

        def propose(starts: np.ndarray, stops: np.ndarray) -> None:
            at, found = self._find(prefix[0, stops] - prefix[0, starts] * powers[stops - starts])
            for score, start, stop in zip(-self.scores[at][found], starts[found], stops[found], strict=True):
                heapq.heappush(pairs, (float(score), int(start), int(stop)))

        propose(np.arange(length - 1), np.arange(2, length + 1))
        while pairs:
            _, start, stop = heapq.heappop(pairs)
            middle = ends[start]
            if middle in (0, stop) or middle >= length or ends[middle] != stop:
                continue
            ends[start], ends[middle], before[stop] = stop, 0, start
            near = [(a, b) for a, b in ((before[start], stop), (start, ends[stop] if stop < length else -1)) if a >= 0 and b > 0]
            if near:
                propose(*np.array(near).T)
        return np.array([ends[:length]], np.int32)

    def _learn(self, words: list[str]) -> None:
        """Encode words of one length and remember their pieces."""
        prefix = self._hashes(words)
        n, length = len(words), prefix.shape[1] - 1
        powers = np.cumprod(np.append(np.uint64(1), np.full(length, BASE)), dtype=np.uint64)
        way = self._best_paths if self.type == UNIGRAM else self._joined_long if length > LONG_WORD else self._joined_pairs
        ends = way(prefix, powers)
        rows, starts = np.nonzero(ends)
        stops = ends[rows, starts]
        at, found = self._find(prefix[rows, stops] - prefix[rows, starts] * powers[stops - starts])
        pieces = np.where(found, self.ids[at], -1).astype(np.int32)
        packed = pieces.tobytes()
        bounds = np.searchsorted(rows, np.arange(n + 1)).tolist()
        bad = set(rows[~found].tolist())
        for i, word in enumerate(words):
            first, last = bounds[i], bounds[i + 1]
            if i in bad:
                own = self._with_bytes(word, pieces[first:last].tolist(), starts[first:last], stops[first:last])
                self.known[word] = np.array(own, np.int32).tobytes()
            else:
                self.known[word] = packed[4 * first : 4 * last]

    def _with_bytes(self, word: str, pieces: list[int], starts: np.ndarray, stops: np.ndarray) -> list[int]:
        """Characters that are no piece as their bytes, or as the unknown piece, once for neighbours."""
        out: list[int] = []
        for piece, start, stop in zip(pieces, starts, stops, strict=True):
            if piece >= 0:
                out.append(piece)
            elif self.byte_ids:
                out += [self.byte_ids[b] for b in word[start:stop].encode()]
            elif not out or out[-1] != self.unknown:
                out.append(self.unknown)
        return out

    def encode_packed(self, texts: list[str]) -> list[np.ndarray]:
        """Pieces of each text as an array."""
        split = [self.words.findall(self.sp.normalize(text)) if text else [] for text in texts]
        if len(self.known) > self.remembered:
            # The words that were seen first are the common ones.
            self.known = dict(islice(self.known.items(), self.remembered // 2))
        new: dict[int, list[str]] = {}
        for word in {word for words in split for word in words}.difference(self.known):
            new.setdefault(len(word), []).append(word)
        for length, words in new.items():
            rows = 1 if length > LONG_WORD else max(1, CELLS // length)
            for i in range(0, len(words), rows):
                self._learn(words[i : i + rows])
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [pieces.tolist() for pieces in self.encode_packed(texts)]

    def decode(self, pieces: list[int]) -> str:
        """The text of the pieces; bytes that form no character become U+FFFD."""
        text = b"".join(map(self.bytes.__getitem__, pieces)).decode("utf-8", "replace")
        return text.replace(SPACE, " ").removeprefix(" ")


def encode_documents(docs: DataFrame, model_file: str, batch_chars: int = 1 << 20) -> DataFrame:
    """``doc_id``, ``n_pieces``, ``pieces`` (ids) and ``lossless`` of every row of ``docs``.

    ``model_file`` must be readable on every executor. ``lossless`` says whether
    decoding the pieces gives the text again; a text that has the model's own space
    mark, or that the model normalises, comes back changed. No begin or end pieces are
    added. A missing or empty text has no pieces. Repeated rows are encoded one by one;
    other columns are ignored, whatever their names.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model_file)
        for batch in batches:
            sizes = np.cumsum([len(text.as_buffer()) for text in batch.column("text")]) // batch_chars
            for part in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(sizes)) + 1):
                if not len(part):
                    continue
                rows = batch.slice(int(part[0]), len(part))
                texts = rows.column("text").to_pylist()
                pieces = codec.encode_packed(texts)
                ends = np.cumsum([0, *map(len, pieces)])
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"),
                        pa.array(np.diff(ends), pa.int64()),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(pieces), pa.int32())),
                        pa.array([codec.decode(own.tolist()) == text for own, text in zip(pieces, texts, strict=True)]),
                    ],
                    ["doc_id", "n_pieces", "pieces", "lossless"],
                )

    return id_and_text(docs).mapInArrow(encoded, ENCODED_SCHEMA)


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``text`` of every row of ``encoded``, from its ``pieces`` (ids).

    ``model_file`` is the model that encoded them, readable on every executor. Missing
    pieces give a missing text; other columns are ignored.
    """

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model_file)
        for batch in batches:
            texts = [codec.decode(own.as_py()) if own.is_valid else None for own in batch.column("pieces")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(decoded, "doc_id long, text string")
