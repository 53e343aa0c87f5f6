"""Near duplicates by sketches of word shingles, banding and an exact check.

A sketch has one value for each of its bins. In the first rounds every shingle is
thrown into a random bin; a bin keeps the smallest value of the earliest round that
reached it. Bins still empty then get a round of their own in which all shingles take
part, so every bin fills, and the share of equal bins stays close to the similarity.
Documents that agree in all bins of a band are candidates; a link needs the full sets.
Where many documents share a band without being linked, blocks of them are compared by
longer sketches first, so that only pairs close to the threshold become rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealcast.llm.common import id_and_text, staged

# Bins of the longer sketches, of which one bit each is kept, and the documents in a block.
FINE_BINS, BLOCK = 2048, 64
# Bins of a sketch and of each of its bands. Wide bands bring fewer unlike documents together.
BANDINGS = [(bins, band_bins) for band_bins in (4, 2, 1) for bins in (128, 256, 512)] + [(FINE_BINS, 1)]
# Highest probability that a pair at the threshold shares no band.
MISSED = 1e-7
# Standard deviations below the threshold up to which a pair's bits may agree and still count.
MARGIN = 5.2
ROUNDS_AT_ONCE = 4096
BASE = np.uint64(0x9E3779B97F4A7C15)
SEEDS = np.arange(1, 2 * FINE_BINS + 1, dtype=np.uint64) * BASE
# At most this many ids, of 8 bytes each, are broadcast.
BROADCAST_IDS = 1_000_000


def _mixed(x: np.ndarray) -> np.ndarray:
    """Every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingles(text: str, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words; of all words if there are fewer."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    data = np.frombuffer(b"".join(words), np.uint8)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths) - lengths
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    sums = np.add.reduceat(_mixed((place.astype(np.uint64) << np.uint64(8)) + data), starts)
    hashes = _mixed(sums + lengths.astype(np.uint64))
    size = min(size, len(words))
    out = hashes[: len(hashes) - size + 1].copy()
    for i in range(1, size):
        out = _mixed(out * BASE + hashes[i : len(hashes) - size + 1 + i])
    return np.unique(out)


def banding(percent: int) -> tuple[int, int]:
    """The first of ``BANDINGS`` that misses few enough pairs of this similarity."""
    if not 1 <= percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    return next((bins, width) for bins, width in BANDINGS if (1 - (percent / 100) ** width) ** (bins // width) <= MISSED)


def sketch(items: np.ndarray, bins: int) -> np.ndarray:
    """One value for each bin (a power of two of them), from a set that is not empty."""
    out, empty = np.zeros(bins, np.uint64), np.ones(bins, bool)
    # A throw as a number that sorts by bin, round and value; small sets play many rounds at once.
    bin_shift = np.uint64(65 - bins.bit_length())
    round_shift = bin_shift - np.uint64(ROUNDS_AT_ONCE.bit_length())
    value = (np.uint64(1) << round_shift) - np.uint64(1)
    at_once = max(1, ROUNDS_AT_ONCE // len(items))
    for number in range(0, bins, at_once):
        seeds = SEEDS[number : min(number + at_once, bins), None]
        thrown = _mixed(items + seeds)
        rounds = np.arange(len(seeds), dtype=np.uint64)[:, None] << round_shift
        thrown = np.sort((thrown >> bin_shift << bin_shift) | rounds | (thrown & value), axis=None)
        at = (thrown >> bin_shift).astype(np.int64)
        first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        first = first[empty[at[first]]]
        out[at[first]] = thrown[first] & value
        empty[at[first]] = False
        if not empty.any():
            return out
    for late in np.flatnonzero(empty):
        out[late] = _mixed(items + SEEDS[bins + late]).min()
    return out


def bands(values: np.ndarray, band_bins: int) -> np.ndarray:
    """One key for each band of a sketch."""
    rows = values.reshape(-1, band_bins)
    keys = np.arange(len(rows), dtype=np.uint64)
    for i in range(band_bins):
        keys = _mixed(keys * BASE + rows[:, i])
    return keys.view(np.int64)


def _sketched(docs: DataFrame, size: int, percent: int) -> DataFrame:
    bins, band_bins = banding(percent)

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, sets, keys = [], [], []
            for text in batch.column("text"):
                items = shingles(text.as_py(), size)
                counts.append(len(items))
                if len(items):
                    sets.append(f"{int(items.sum()):016x}{int(np.bitwise_xor.reduce(_mixed(items))):016x}")
                    keys.append(bands(sketch(items, bins), band_bins))
                else:
                    sets.append(None)
                    keys.append(None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(counts, pa.int64()),
                    pa.array(sets, pa.string()),
                    pa.array(keys, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_id", "bands"],
            )

    schema = "doc_id long, n_shingles long, set_id string, bands array<long>"
    return id_and_text(docs).mapInArrow(sketches, schema)


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id`` and ``items``, the bytes of its sorted shingle hashes."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = [shingles(text.as_py(), size).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(items, pa.binary())], ["doc_id", "items"])

    return id_and_text(docs).mapInArrow(sets, "doc_id long, items binary")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose sets share at least ``percent`` of their union."""
    of_a, of_b = (sets.select(F.col("doc_id").alias(c), F.col("items").alias(f"items_{c}")) for c in "ab")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("items_a"), batch.column("items_b"), strict=True):
                x, y = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                short, long = sorted((x, y), key=len)
                common = 0
                if 100 * len(short) >= percent * len(long):
                    at = np.searchsorted(long, short)
                    common = int((long[np.minimum(at, len(long) - 1)] == short).sum())
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(of_a, "a").join(of_b, "b").select("a", "b", "items_a", "items_b").mapInArrow(links, "a long, b long").distinct()


def _marked(sets: DataFrame) -> DataFrame:
    """``doc_id`` and ``marks``, one bit for each bin of a long sketch of its set."""

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = (sketch(np.frombuffer(items.as_buffer(), np.uint64), FINE_BINS) for items in batch.column("items"))
            bits = [np.packbits((_mixed(v) & np.uint64(1)).astype(np.uint8)).tobytes() for v in values]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits, pa.binary())], ["doc_id", "marks"])

    return sets.mapInArrow(marks, "doc_id long, marks binary")


def _promising(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of different components in a band that may be linked by their ``marks``.

    ``members`` has ``band``, ``n_blocks``, ``doc_id``, ``component``, ``bands`` and ``marks``.
    Each band is cut into blocks, and every two blocks meet in one row. A pair comes from the
    first band that both share only.
    """
    equal_bits = (1 + percent / 100) / 2
    most_apart = FINE_BINS * (1 - equal_bits) + MARGIN * (FINE_BINS * equal_bits * (1 - equal_bits)) ** 0.5

    def columns(block: pa.ListScalar) -> tuple[np.ndarray, ...]:
        rows = block.values
        marks = np.frombuffer(b"".join(rows.field("marks").to_pylist()), np.uint64).reshape(len(rows), -1)
        keys = rows.field("bands").flatten().to_numpy().reshape(len(rows), -1)
        return rows.field("doc_id").to_numpy(), rows.field("component").to_numpy(), keys, marks

    def promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for band, same, *blocks in zip(*(batch.column(c) for c in ("band", "same", "block_a", "block_b")), strict=True):
                (ids_a, component_a, keys_a, marks_a), (ids_b, component_b, keys_b, marks_b) = map(columns, blocks)
                apart = np.bitwise_count(marks_a[:, None] ^ marks_b[None]).sum(axis=2, dtype=np.int64)
                near = (apart <= most_apart) & (component_a[:, None] != component_b[None])
                i, j = np.nonzero(np.triu(near) if same.as_py() else near)
                shared = keys_a[i] == keys_b[j]
                here = keys_a[i, shared.argmax(axis=1)] == band.as_py()
                yield pa.RecordBatch.from_arrays([pa.array(ids_a[i[here]]), pa.array(ids_b[j[here]])], ["a", "b"])

    block = F.expr("pmod(xxhash64(doc_id), n_blocks)").alias("block")
    member = F.struct("doc_id", "component", "bands", "marks")
    blocks = staged(members.groupBy("band", block).agg(F.collect_list(member).alias("members")), "blocks")
    a, b = (blocks.select("band", F.col("block").alias(f"no_{c}"), F.col("members").alias(f"block_{c}")) for c in "ab")
    meetings = a.join(b, "band").where("no_a <= no_b")
    return meetings.select("band", (F.col("no_a") == F.col("no_b")).alias("same"), "block_a", "block_b").mapInArrow(promising, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``component``, the smallest id that its links (``a``, ``b``) reach, for every linked id.

    In each round every id moves to its first neighbour and links follow, until none is left
    between different ids. First means smallest in the first two rounds and every other one after
    them, which settles groups around one id at once. In the rounds between it means first in a
    new random order, which halves chains of any order. So the number of rounds grows with the logarithm of the longest chain.
    """
    labels = None
    edges = staged(links.where("a != b").select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))).distinct(), "links")
    number = 0
    while not edges.isEmpty():
        shuffled = number > 0 and number % 2 == 0
        own, other = (F.struct((F.xxhash64(F.lit(number), c) if shuffled else F.col(c)).alias("place"), F.col(c).alias("id")) for c in "ab")
        first = edges.groupBy("a").agg(F.least(F.first(own), F.min(other)).alias("first"))
        moves = staged(first.select(F.col("a").alias("old"), F.col("first.id").alias("new")), "moves")
        if labels is None:
            labels = moves.select(F.col("old").alias("doc_id"), F.col("new").alias("component"))
        else:
            moved = labels.join(moves, F.col("component") == F.col("old"), "left")
            labels = staged(moved.select("doc_id", F.coalesce("new", "component").alias("component")), "labels")
        ends = [moves.select(F.col("old").alias(c), F.col("new").alias(f"new_{c}")) for c in "ab"]
        moved = edges.join(ends[0], "a").join(ends[1], "b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
        edges = staged(moved.where("a != b").distinct(), "links")
        number += 1
    if labels is None:
        return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("component"))
    smallest = labels.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return labels.join(smallest, "component").select("doc_id", F.col("smallest").alias("component"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Words are split at ASCII white space, with A-Z in lower case. Documents are linked if
    their sets of ``shingle_words``-word shingles share at least ``percent`` of their union;
    ``component_id`` is the smallest id that links reach, and that document is ``kept``. A text
    with fewer words is one shingle; one without words is linked with nothing. Rows
    with the same id count as one document that is linked by any of its texts. A row
    without an id is kept unless it has the shingles of one with an id. Other columns are ignored.

    A pair at the threshold, which can be from 1 to 100 percent, is missed by the bands, and by the
    longer sketches, with a probability of about one in ten million each.
    """
    rows = staged(_sketched(docs, shingle_words, percent), "sketches")
    equal = rows.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.first("bands").alias("bands")
    )
    firsts = staged(equal.where("first_id is not null"), "firsts")
    keyed = firsts.select("first_id", F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.min("first_id").alias("least"), F.max("first_id").alias("most")).where("least < most")
    members = staged(keyed.join(shared, "band").select("band", "first_id", "least"), "bands")

    candidates = staged(members.select(F.col("first_id").alias("doc_id")).distinct(), "candidates")
    wanted = F.broadcast(candidates) if candidates.count() <= BROADCAST_IDS else candidates
    sets = staged(_sets(docs.join(wanted, "doc_id", "left_semi"), shingle_words), "sets")

    # First each document with one other: the smallest that it shares a band with.
    stars = members.where("least < first_id").groupBy(F.col("first_id").alias("b")).agg(F.min("least").alias("a"))
    links = staged(_linked(stars.select("a", "b"), sets, percent), "star-links")
    found = components(links)

    # Then what these links have not joined in a band.
    grouped = staged(
        members.join(found, members["first_id"] == found["doc_id"], "left").select(
            "band", F.col("first_id").alias("doc_id"), F.coalesce("component", "first_id").alias("component")
        ),
        "band-components",
    )
    open_bands = (
        grouped.groupBy("band")
        .agg(F.min("component").alias("x"), F.max("component").alias("y"), F.ceil(F.count("*") / BLOCK).alias("n_blocks"))
        .where("x < y")
        .select("band", "n_blocks")
    )
    open_rows = staged(grouped.join(open_bands, "band"), "open-bands")
    marks = staged(_marked(sets.join(open_rows.select("doc_id").distinct(), "doc_id", "left_semi")), "marks")
    details = marks.join(firsts.select(F.col("first_id").alias("doc_id"), "bands"), "doc_id")
    rest = staged(_promising(open_rows.join(details, "doc_id"), percent), "promising")
    found = staged(components(links.unionByName(staged(_linked(rest, sets, percent), "other-links"))), "components")

    of_set = firsts.select("set_id", "first_id").join(found, F.col("first_id") == found["doc_id"], "left").select(
        "set_id", F.coalesce("component", "first_id").alias("component_id")
    )
    component = F.coalesce("component_id", "doc_id")
    return rows.join(of_set, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"),
    )
