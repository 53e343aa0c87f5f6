"""Remove passages that occur earlier in the corpus, to the byte.

Whether a string of 100 bytes is a repeat is decided by ranks of growing length. The
shortest strings are ranked only where the text itself says so: at the smallest hash of
any 32 bytes in each string, which falls on the same place in every copy. Ranks that
are unique end there. The others are compared with all that surrounds them, which
settles the inside of repeated passages. Around their ends neighbouring strings are
taken together, a quarter of those with the same seed at a time: only where the bytes
that all of them share occur again does every single position get a pair of ranks, one
for each half of its string. Of equal ranks the first in the corpus stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealcast.llm.common import id_and_text, staged

LENGTH, SEED_LENGTH = 100, 32
HALF = LENGTH // 2
SIDE = LENGTH - SEED_LENGTH
QUARTERS = 4
# How far before its seed a string of each quarter begins at least; then the end of the last.
QUARTER_STARTS = [-(-(SIDE + 1) * quarter // QUARTERS) for quarter in range(QUARTERS + 1)]
CHUNK = 1 << 20
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(5).integers(0, 1 << 64, 256, np.uint64)
# Powers of the base and of its inverse, for every place in a chunk with its margins.
SPAN = CHUNK + 4 * LENGTH
POWERS = np.cumprod(np.append(np.uint64(1), np.full(SPAN, BASE, np.uint64)), dtype=np.uint64)
INVERSES = np.cumprod(np.append(np.uint64(1), np.full(SPAN, pow(BASE, -1, 1 << 64), np.uint64)), dtype=np.uint64)

CLEANED_SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, removed array<bigint>"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(29))


class Chunk:
    """Hashes of the substrings of one stretch of a text, with enough bytes around it."""

    def __init__(self, data: np.ndarray, start: int):
        """The strings of ``LENGTH`` bytes that begin in ``CHUNK`` bytes from ``start``."""
        self.base = max(0, start - LENGTH)
        part = data[self.base : start + CHUNK + 2 * LENGTH]
        self.sums = np.append(np.uint64(0), np.cumsum(BYTE_VALUES[part] * INVERSES[: len(part)], dtype=np.uint64))
        self.end = self.base + len(part)
        self.starts = np.arange(start, min(start + CHUNK, len(data) - LENGTH + 1))
        # Smallest seed of each string: hash first, place second, so the leftmost wins.
        first = start - self.base
        places = np.arange(first, first + len(self.starts) + SIDE)
        seeds = (_mixed(self.ranks(places, SEED_LENGTH, shifted=True)) & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64)
        reach = 1
        while reach < SIDE + 1:
            step = min(reach, SIDE + 1 - reach)
            seeds = np.minimum(seeds[:-step], seeds[step:])
            reach += step
        self.seeds = (seeds & np.uint64(0xFFFFFFFF)).astype(np.int64) + self.base

    def ranks(self, places: np.ndarray, length: int | np.ndarray, shifted: bool = False) -> np.ndarray:
        """Hashes of the strings of ``length`` bytes at ``places`` of the text."""
        at = places if shifted else places - self.base
        return (self.sums[at + length] - self.sums[at]) * POWERS[at]


    def quarters(self) -> np.ndarray:
        """Seed and quarter of each string, as one number."""
        return self.seeds * QUARTERS + (self.seeds - self.starts) * QUARTERS // (SIDE + 1)


def chunks(text: bytes) -> Iterator[Chunk]:
    data = np.frombuffer(text, np.uint8)
    for start in range(0, len(data) - LENGTH + 1, CHUNK):
        yield Chunk(data, start)


def _surroundings(places: np.ndarray, n_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """All bytes that share a string of ``LENGTH`` with the seeds at ``places``."""
    return np.maximum(places - SIDE, 0), np.minimum(places + LENGTH, n_bytes)


def _shared_bytes(chunk: Chunk, places: np.ndarray, n_bytes: int) -> np.ndarray:
    """Short hashes, packed into one number, of the bytes common to all strings of each quarter.

    Equal bytes have equal hashes; a chance match only costs a needless comparison.
    """
    packed = np.zeros(len(places), np.uint64)
    for quarter in range(QUARTERS):
        low, high = places - QUARTER_STARTS[quarter], places + LENGTH + 1 - QUARTER_STARTS[quarter + 1]
        exists = (low >= 0) & (high <= n_bytes)
        hashes = _mixed(chunk.ranks(np.where(exists, low, places), np.where(exists, high - low, 0)))
        packed |= (hashes >> np.uint64(48)) << np.uint64(16 * quarter)
    return packed


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["seed", "around", "shared", "doc_id", "place", "length"]
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            data, last = text.as_buffer(), -1
            for chunk in chunks(data):
                places = chunk.seeds[np.append(chunk.seeds[0] != last, chunk.seeds[1:] != chunk.seeds[:-1])]
                if not len(places):
                    continue
                last = places[-1]
                low, high = _surroundings(places, data.size)
                sides = ((places - low) * LENGTH * 2 + high - places).astype(np.uint64)
                around = _mixed(chunk.ranks(low, high - low) + _mixed(sides + np.uint64(1)))
                seed = chunk.ranks(places, SEED_LENGTH)
                shared = _shared_bytes(chunk, places, data.size)
                ranks = (column.view(np.int64) for column in (seed, around, shared))
                columns = (*ranks, np.full(len(places), doc_id), places, high - low)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rank pairs of the single positions whose quarter is listed."""
    for batch in batches:
        for doc_id, text, quarters in zip(*(batch.column(c) for c in ("doc_id", "text", "quarters")), strict=True):
            doc_id, quarters = doc_id.as_py(), quarters.values.to_numpy()
            for chunk in chunks(text.as_buffer()):
                at = chunk.starts[np.isin(chunk.quarters(), quarters)]
                pair = [chunk.ranks(at + shift, HALF).view(np.int64) for shift in (0, HALF)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in (*pair, np.full(len(at), doc_id), at)], ["left", "right", "doc_id", "place"]
                )


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the listed spans (start and end in turn) out of each text."""
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]
        + [("kept_sha256", pa.string()), ("removed", pa.list_(pa.int64()))]
    )
    for batch in batches:
        rows = []
        for doc_id, text, starts, ends in zip(*(batch.column(c) for c in ("doc_id", "text", "starts", "ends")), strict=True):
            data, removed, kept, at = text.as_buffer(), [], hashlib.sha256(), 0
            if starts.is_valid:
                low, high = np.array(starts.as_py()), np.array(ends.as_py())
                order = np.argsort(low, kind="stable")
                low, high = low[order], np.maximum.accumulate(high[order])
                opens = np.append(True, low[1:] > high[:-1])
                removed = np.stack([low[opens], high[np.append(opens[1:], True)]], axis=1).reshape(-1).tolist()
            view = memoryview(data)
            for start, end in zip(removed[::2], removed[1::2], strict=True):
                kept.update(view[at:start])
                at = end
            kept.update(view[at:])
            n_removed = sum(removed[1::2]) - sum(removed[::2])
            rows.append((doc_id.as_py(), data.size, n_removed, len(removed) // 2, kept.hexdigest(), removed))
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in rows], schema)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of every text without the passages of 100 bytes or more that occur earlier.

    A byte goes if any string of 100 bytes that covers it also begins earlier: in a document
    with a smaller ``doc_id``, or earlier in the same text. Strings are compared as they are
    in the input and never cross documents. Returns ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans``, ``kept_sha256`` and ``removed``, the start and end of every removed run in turn.
    A missing text counts as empty. Ids should be unique: rows that share one are searched
    as one document and lose the same places. Texts without an id stay whole and are not searched.
    Other columns are ignored.
    """
    texts = id_and_text(docs)
    known = texts.where("doc_id is not null")
    found = known.mapInArrow(_seeds, "seed long, around long, shared long, doc_id long, place long, length long")
    of_seed = Window.partitionBy("seed")
    first = F.row_number().over(Window.partitionBy("seed", "around").orderBy("doc_id", "place")) == 1
    repeated = (
        found.withColumn("is_first", first)
        .withColumn("least", F.min("around").over(of_seed))
        .withColumn("most", F.max("around").over(of_seed))
        .where("not is_first or least < most")
    )
    open_quarters = []
    for quarter in range(QUARTERS):
        shared = F.shiftright("shared", 16 * quarter).bitwiseAND(0xFFFF)
        again = F.count_if("is_first").over(Window.partitionBy("seed", shared)) > 1
        repeated = repeated.withColumn(f"again_{quarter}", again)
        open_quarters.append(F.when(F.col(f"again_{quarter}"), F.col("place") * QUARTERS + quarter))
    quarters = F.when(F.col("is_first"), F.array_compact(F.array(*open_quarters)))
    repeated = staged(repeated.select("doc_id", "place", "length", "is_first", quarters.alias("quarters")), "repeated-seeds")
    low = F.greatest(F.col("place") - SIDE, F.lit(0))
    inside = repeated.where(f"not is_first and length >= {LENGTH}").select("doc_id", low.alias("start"), (low + F.col("length")).alias("end"))

    open_strings = repeated.where("is_first and size(quarters) > 0").groupBy("doc_id").agg(F.flatten(F.collect_list("quarters")).alias("quarters"))
    pairs = known.join(open_strings, "doc_id").mapInArrow(_ends, "left long, right long, doc_id long, place long")
    earlier = F.row_number().over(Window.partitionBy("left", "right").orderBy("doc_id", "place")) > 1
    at_ends = pairs.withColumn("earlier", earlier).where("earlier").select("doc_id", F.col("place").alias("start"), (F.col("place") + LENGTH).alias("end"))

    spans = inside.unionByName(at_ends).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return (
        texts.join(staged(spans, "repeated-spans"), "doc_id", "left")
        .select("doc_id", "text", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends"))
        .mapInArrow(_cleaned, CLEANED_SCHEMA)
    )
