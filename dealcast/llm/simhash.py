"""Document fingerprints that stay close when a text changes a little.

Each pair of neighbouring words is hashed to 64 bits and votes for every bit that
it sets and against the others, as often as it occurs. The signs of the sums are the
fingerprint. Near fingerprints are found by block tables: of six blocks of bits, three
differing bits leave three alike, so comparing rows that agree in any three blocks
finds them all.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealcast.llm.common import staged

SPACES = " \t\n\x0b\f\r"
BITS = 64
LAST = (1 << 63) - 1


def _votes() -> list[Column]:
    """Votes for bits i (lower half) and i + 32 (upper half), summed together."""
    both = F.lit((1 << 32) + 1)
    return [F.sum(F.shiftright("term", i).bitwiseAND(both)).alias(f"v{i}") for i in range(BITS // 2)]


def _signs() -> Column:
    """The fingerprint: bits for which more than half of all terms voted."""
    low = F.lit((1 << 32) - 1)

    def bit(votes: Column, at: int) -> Column:
        return F.when(votes * 2 > F.col("terms"), F.lit(1 << at if at < 63 else -(1 << 63))).otherwise(F.lit(0))

    bits = [bit(F.col(f"v{i}").bitwiseAND(low), i) for i in range(32)]
    bits += [bit(F.shiftright(f"v{i}", 32), i + 32) for i in range(32)]
    return reduce(Column.bitwiseOR, bits)


def fingerprints(texts: DataFrame, keys: list[str], carried: list[str] | None = None) -> DataFrame:
    """``fingerprint`` (long) of ``text`` for each value of ``keys``, which must tell the rows apart.

    Equal texts have equal fingerprints. A text without words counts as one empty
    word. ``carried`` names columns of numbers to keep; as aggregates they cost less
    for each word than long keys do.
    """
    words = F.split(F.btrim("text", F.lit(SPACES)), f"[{SPACES}]+")
    following = F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0)))
    pairs = F.explode(F.arrays_zip(F.col("words").alias("a"), following.alias("b")))
    kept = carried or []
    return (
        texts.select(*keys, *kept, words.alias("words"))
        .select(*keys, *kept, pairs.alias("pair"))
        .select(*keys, *kept, F.xxhash64("pair.a", "pair.b").alias("term"))
        .groupBy(*keys)
        .agg(F.count("*").alias("terms"), *[F.max(c).alias(c) for c in kept], *_votes())
        .select(*keys, *kept, _signs().alias("fingerprint"))
    )


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def as_hex(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def _ranges(docs: DataFrame, rows_per_range: int) -> DataFrame:
    """``docs`` dealt into ranges of ``at``, each with the row that follows its last one as a guest.

    The bounds are ids that occur, so a row whose id is a bound starts its range and
    is also the guest of the range before. After the last range comes the first.
    """
    n = docs.count()
    depth = min(14, max(0, (n // rows_per_range).bit_length()))
    shares = [i / (1 << depth) for i in range(1 << depth)]
    found = docs.agg(F.min("at"), F.percentile_approx("at", shares, 100_000)).first()
    bounds = sorted({found[0], *(found[1] or [])}) if n else [0]
    filled = F.lit(bounds + [LAST] * ((2 << depth) - len(bounds)))
    # Binary search for the last bound that is not above the id.
    search = F.aggregate(
        F.lit([1 << i for i in reversed(range(depth + 1))]),
        F.lit(0),
        lambda low, step: F.when((low + step < len(bounds)) & (F.get(filled, low + step) <= F.col("at")), low + step).otherwise(low),
    )
    own = F.struct(F.col("range_no"), F.lit(0).alias("guest"))
    before = F.struct(F.pmod(F.col("range_no") - 1, F.lit(len(bounds))).alias("range_no"), F.lit(1).alias("guest"))
    starts = F.get(filled, "range_no") == F.col("at")
    homes = F.when(starts, F.array(own, before)).otherwise(F.array(own))
    return docs.withColumn("range_no", search).select(*docs.columns, F.inline(homes))


def compare_with_edits(docs: DataFrame, radius: int = 3, rows_per_range: int = 1024) -> DataFrame:
    """How the fingerprint of every text compares with that of an edited text and of the next text.

    The edit replaces the last quarter of a text's characters by as many from the start
    of the next document by ``doc_id`` (after the last: the first). Returns ``doc_id``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint`` (hexadecimal),
    ``near_edited`` and ``near_next`` (share of equal bits), ``n_same``, the number of other
    rows with the same fingerprint, and ``n_near``, the number of other fingerprints in
    ``docs`` within ``radius`` bits. A missing text counts as empty. Rows with the same id follow each other by text, rows without an id come
    last. Other columns are ignored, whatever their names.
    """
    texts = docs.select(
        F.coalesce(docs["doc_id"], F.lit(LAST)).alias("at"), docs["doc_id"], F.coalesce(docs["text"], F.lit("")).alias("text")
    )
    dealt = _ranges(texts, rows_per_range)
    order = Window.partitionBy("range_no").orderBy("guest", "at", "text")
    n_chars, quarter = F.char_length("text"), F.floor(F.char_length("text") / 4).cast("int")
    edited = F.concat(F.left("text", n_chars - quarter), F.left(F.coalesce("next", F.lit("")), quarter))
    keys, kept = ["range_no", "row_no"], ["doc_id", "guest", "n_chars", "sha_0", "sha_1", "sha_2", "sha_3"]
    digest = {f"sha_{i}": F.conv(F.substring("edited_sha256", 16 * i + 1, 16), 16, -10).cast("long") for i in range(4)}
    versions = [F.struct(F.lit(e).alias("is_edited"), F.col(c).alias("text")) for e, c in ((0, "text"), (1, "edited"))]
    pairs = (
        dealt.withColumn("row_no", F.row_number().over(order))
        .withColumn("next", F.lead("text").over(order))
        .withColumns({"edited": edited, "n_chars": n_chars.cast("long")})
        .withColumn("edited_sha256", F.sha2("edited", 256))
        .withColumns(digest)
        .select(*keys, *kept, F.inline(F.array(*versions)))
    )
    both = (
        fingerprints(pairs, [*keys, "is_edited"], kept)
        .groupBy(*keys)
        .agg(
            *[F.max(c).alias(c) for c in kept],
            *[F.max(F.when(F.col("is_edited") == e, F.col("fingerprint"))).alias(c) for e, c in ((0, "own"), (1, "edited"))],
        )
        .withColumn("edited_sha256", F.concat(*[as_hex(F.col(c)) for c in digest]))
    )
    following = F.lead("own").over(Window.partitionBy("range_no").orderBy("row_no"))
    compared = staged(both.withColumn("following", following).where("guest = 0"), "fingerprints")
    links = near_fingerprints(compared.select(F.col("own").alias("fingerprint")), radius)
    n_near = links.select(F.explode(F.array("a", "b")).alias("own")).groupBy("own").agg(F.count("*").alias("n_near"))
    n_same = compared.groupBy("own").agg((F.count("*") - 1).alias("n_same")).where("n_same > 0")
    alike = staged(n_same.join(n_near, "own", "full"), "alike")
    return compared.join(alike, "own", "left").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_hex(F.col("own")).alias("fingerprint"),
        as_hex(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"),
        F.coalesce("n_same", F.lit(0)).alias("n_same"),
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
    )


def near_fingerprints(fingerprints: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """Every pair of different fingerprints that differ in at most ``radius`` bits, once.

    ``fingerprints`` has a long column ``fingerprint``; repeated values count as one.
    Returns ``a`` < ``b`` and ``distance``. One table for each choice of
    ``blocks - radius`` blocks holds the fingerprints by these blocks' bits. A pair
    that meets in several tables is taken from the first.
    """
    if not 0 < radius < blocks <= BITS:
        raise ValueError("radius must be at least 1 and below the number of blocks")
    ends = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(ends, ends[1:], strict=False)]
    tables = [sum(masks[i] for i in chosen) for chosen in combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << BITS) if m >= 1 << (BITS - 1) else m for m in tables]
    once = fingerprints.where("fingerprint is not null").select("fingerprint").distinct()
    keyed = once.select(
        "fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("table_no", "bits")
    )
    a, b = keyed.alias("a"), keyed.alias("b")
    differing = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    first = reduce(lambda rest, i: F.when(differing.bitwiseAND(F.lit(signed[i])) == 0, i).otherwise(rest), reversed(range(len(signed))), F.lit(-1))
    alike = (F.col("a.table_no") == F.col("b.table_no")) & (F.col("a.bits") == F.col("b.bits"))
    near = (F.col("a.fingerprint") < F.col("b.fingerprint")) & (F.bit_count(differing) <= radius) & (first == F.col("a.table_no"))
    return a.join(b, alike & near).select(
        F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"), F.bit_count(differing).alias("distance")
    )
