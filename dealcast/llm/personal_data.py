"""Find personal data in texts, and the words that give it away.

Addresses and numbers are found by patterns. Around each of them the corpus shows which
words keep company with it: information theory measures how much of a value's surprise a
word takes away, which is all of it if the word never occurs without the value. Words
above one threshold are replaced by something more general, above another one removed.
Everything is an expression of Spark, inside one pass over each text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcast.llm.common import id_and_text, staged

# Each pattern starts only where a run of its characters starts (or the last match ended) and never
# gives characters back, so that long runs take linear time. The matches are the same as without that.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
TERM = r"[\p{L}\p{N}]{3,}"
EDGES = (r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])")
BROADCAST_ROWS = 100_000
BLOCK = 256


def _running_sums(numbers: Column) -> Column:
    """Running sums of an array, gathered in blocks so that long arrays aren't copied for each element."""
    none = F.array().cast("array<int>")

    def add(state: Column, number: Column) -> Column:
        total = state["total"] + number
        now = F.concat(state["now"], F.array(total))
        full = F.size(now) >= BLOCK
        return F.struct(
            F.when(full, F.concat(state["done"], F.array(now))).otherwise(state["done"]).alias("done"),
            F.when(full, none).otherwise(now).alias("now"),
            total.alias("total"),
        )

    start = F.struct(F.array().cast("array<array<int>>").alias("done"), none.alias("now"), F.lit(0).alias("total"))
    return F.aggregate(numbers, start, add, lambda state: F.flatten(F.concat(state["done"], F.array(state["now"]))))


def _columns(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` with more columns, each computed once a row, however often later expressions use it."""
    return df.select("*", F.inline(F.array(F.struct(*(c.alias(name) for name, c in columns.items())))))


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$"),
        "card": F.length(digits).between(14, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(10, 15),
        "term": F.lit(True),
    }[kind]


def _with_matches(df: DataFrame, patterns: dict[str, Column], near: int = 0) -> DataFrame:
    """``df`` with an array for each kind: start, end, value and surroundings of its matches in ``text``.

    Starts and ends count code points. What lies between the matches gives their places.
    """
    df = _columns(df, {kind: F.regexp_extract_all("text", pattern, F.lit(0)) for kind, pattern in patterns.items()})
    gaps = {f"{kind}_gaps": F.when(F.size(kind) > 0, F.split("text", pattern, -1)) for kind, pattern in patterns.items()}
    df = _columns(df, gaps)
    ends = {f"{k}_ends": _running_sums(F.zip_with(k, F.slice(f"{k}_gaps", 1, F.size(k)), lambda m, g: F.length(m) + F.length(g))) for k in patterns}
    df = _columns(df, ends)

    def spans(kind: str) -> Column:
        after = F.slice(f"{kind}_gaps", 2, F.size(kind))
        parts = F.arrays_zip(F.col(kind).alias("value"), F.col(f"{kind}_ends").alias("end"), F.col(f"{kind}_gaps").alias("before"), after.alias("after"))
        found = F.filter(parts, lambda x: x["value"].isNotNull() & _valid(kind, x["value"]))
        return F.transform(
            found,
            lambda x: F.struct(
                (x["end"] - F.length(x["value"])).alias("start"),
                F.lit(KINDS.index(kind)).alias("kind_no"),
                x["end"].alias("end"),
                x["value"].alias("value"),
                F.right(x["before"], F.lit(near)).alias("before"),
                F.left(x["after"], F.lit(near)).alias("after"),
            ),
        )

    df = df.withColumns({f"{kind}_spans": F.coalesce(spans(kind), F.array()) for kind in patterns})
    return df.drop(*patterns, *gaps, *ends)


def find_values(docs: DataFrame, near: int = 100) -> DataFrame:
    """``doc_id``, ``text`` and ``spans``, the values found by patterns, in order of start and kind.

    Of a value's surroundings, ``near`` characters on either side are kept, up to the next
    value of its kind.
    """
    found = _with_matches(id_and_text(docs), {kind: F.lit(p) for kind, p in PATTERNS.items()}, near)
    names = [f"{kind}_spans" for kind in PATTERNS]
    return found.withColumn("spans", F.array_sort(F.concat(*names))).drop(*names)


def _small(df: DataFrame) -> DataFrame:
    """``df``, already written, to be broadcast if its row count allows it."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def disclosing_terms(docs: DataFrame, generalise: float, remove: float, least_texts: int, most_constant: float, near: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``term`` and ``removed`` for each word of ``docs`` that gives away a value."""
    texts = id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))
    n_texts = F.lit(float(max(2, docs.count())))
    found = find_values(docs, near).where(F.size("spans") > 0)
    around = F.concat_ws(
        " ",
        F.regexp_replace("span.before", rf"^[\p{{L}}\p{{N}}]+(?=.{{{near - 30},}})", " "),
        F.regexp_replace("span.after", rf"(?<=.{{{near - 30}}})[\p{{L}}\p{{N}}]+$", " "),
    )
    values = "|".join(f"(?:{p})" for p in PATTERNS.values())
    mentions = staged(
        found.select(F.xxhash64("text").alias("text_hash"), F.explode("spans").alias("span")).select(
            "text_hash",
            F.concat_ws(":", "span.kind_no", F.lower("span.value")).alias("value"),
            F.array_distinct(F.regexp_extract_all(F.regexp_replace(around, values, " "), F.lit(TERM), F.lit(0))).alias("terms"),
        ),
        "disclosure-mentions",
    )
    pairs = mentions.select("text_hash", "value", F.explode("terms").alias("term")).distinct()
    of_value = (
        mentions.groupBy("value", "text_hash").agg(F.max(F.size("terms")).alias("n_terms"))
        .groupBy("value").agg((F.count("*") / n_texts).alias("p_value"), F.avg("n_terms").alias("n_terms"))
    )
    near_any = pairs.select("text_hash", "term").distinct().groupBy("term").agg(F.count("*").alias("near_any"))

    def disclosure(texts_with_term: str) -> Column:
        """Share of the value's surprise that the term takes away; 1 if it never occurs without the value."""
        return 1 - F.log(F.col("together") / F.col(texts_with_term)) / F.log("p_value")

    together = pairs.groupBy("value", "term").agg(F.count("*").alias("together")).where(F.col("together") >= least_texts)
    candidates = staged(
        together.join(of_value.where("p_value < 1"), "value").join(near_any, "term").where(disclosure("near_any") >= generalise),
        "disclosure-candidates",
    )
    terms = _small(staged(candidates.select("term").distinct(), "disclosure-terms"))
    words = texts.select("doc_id", "text_hash", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(TERM), F.lit(0)))).alias("term"))
    places = staged(words.join(terms, "term"), "disclosure-places")
    everywhere = places.select("text_hash", "term").distinct().groupBy("term").agg(F.count("*").alias("everywhere"))
    strong = staged(
        candidates.join(everywhere, "term").withColumn("disclosure", disclosure("everywhere")).where(F.col("disclosure") >= generalise),
        "disclosure-strong",
    )
    # If much of what surrounds a value is always the same, a passage was copied, and its words name nobody.
    copied = strong.groupBy("value").agg(F.count("*").alias("n"), F.first("n_terms").alias("n_terms")).where(F.col("n") > most_constant * F.col("n_terms"))
    chosen = strong.join(copied, "value", "left_anti").groupBy("term").agg((F.max("disclosure") >= remove).alias("removed"))
    return places.join(chosen, "term").select("doc_id", "text_hash", "term", "removed").distinct()


def _replaced(df: DataFrame, kind: str, pattern: Column, instead: Column | None = None) -> DataFrame:
    """``df`` with every valid match in ``clean`` replaced by its kind, or what ``instead`` looks up for it."""
    df = _columns(df, {"hits": F.regexp_extract_all("clean", pattern, F.lit(0)), "gaps": F.split("clean", pattern, -1)})
    new = (lambda m: F.when(_valid(kind, m), F.lit(f"<{kind}>")).otherwise(m)) if instead is None else (lambda m: F.element_at(instead, m))
    mixed = F.zip_with("gaps", F.transform("hits", new), lambda gap, hit: F.concat(gap, F.coalesce(hit, F.lit(""))))
    return df.withColumn("joined", F.array_join(mixed, "")).drop("clean", "hits", "gaps").withColumnRenamed("joined", "clean")


def sanitise(
    docs: DataFrame,
    generalise: float = 0.9,
    remove: float = 0.97,
    least_texts: int = 3,
    most_constant: float = 0.25,
    near: int = 100,
) -> DataFrame:
    """Personal data in every row of ``docs``, and the text without it.

    Returns ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_spans`` and
    ``spans`` (``kind:start:end`` joined by commas, in code points, end exclusive, ordered by
    start and kind; ``spans`` adds those of disclosing words, of kind ``term``) and ``clean``, the text with values
    replaced by ``<email>`` and so on, and disclosing words by ``<name>`` or ``<number>`` or nothing.

    A word discloses a value if it occurs near it in at least ``least_texts`` different texts and
    takes away at least the share ``generalise`` of its surprise; from ``remove`` on it is removed.
    Values whose surroundings are mostly constant (``most_constant``) are left out of that, since
    copied passages are no evidence. A missing or empty text has no spans. Repeated rows are
    treated alike; other columns are ignored, whatever their names.
    """
    terms = disclosing_terms(docs, generalise, remove, least_texts, most_constant, near)
    general = F.when(F.col("removed"), "").when(F.col("term").rlike(r"^\p{N}+$"), "<number>").otherwise("<name>")
    hits = staged(
        terms.groupBy(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash")).agg(
            F.map_from_entries(F.collect_list(F.struct("term", general.alias("general")))).alias("general")
        ),
        "disclosure-hits",
    )
    found = find_values(docs, 0)
    joined = found.join(_small(hits), found["doc_id"].eqNullSafe(F.col("hit_id")) & (F.xxhash64("text") == F.col("hit_hash")), "left")
    nothing = F.lit("(?!)")
    pattern = F.coalesce(F.concat(F.lit(EDGES[0] + "(?:"), F.array_join(F.map_keys("general"), "|"), F.lit(")" + EDGES[1])), nothing)
    joined = _with_matches(_columns(joined, {"pattern": pattern}), {"term": F.col("pattern")})
    outside = F.filter("term_spans", lambda t: ~F.exists("spans", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    joined = joined.withColumn("all_spans", F.array_sort(F.concat("spans", outside)))

    def listed(spans: str) -> Column:
        kind = lambda x: F.element_at(F.array(*map(F.lit, KINDS)), x["kind_no"] + 1)
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", kind(x), x["start"], x["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind_no"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    out = joined.select(
        "doc_id",
        *map(number, PATTERNS),
        listed("spans").alias("base_spans"),
        listed("all_spans").alias("spans"),
        "pattern",
        "general",
        F.col("text").alias("clean"),
    )
    for kind, own in PATTERNS.items():
        out = _replaced(out, kind, F.lit(own))
    return _replaced(out, "term", F.col("pattern"), F.col("general")).drop("pattern", "general")
