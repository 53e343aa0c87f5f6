"""Judge URLs by rules for hosts with their subdomains and for paths.

With its labels reversed, a host begins with every host above it, so in sorted order
a rule covers one interval of hosts, and intervals are nested or apart. Rules and URLs
are sorted together; one sweep over each range keeps a stack of the rules it is in.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcast.llm.common import staged

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
JUDGED_SCHEMA = "page_id long, host string, path string, rule string, verdict string"


def url_host(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """From the end of the host to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def _reversed(host: Column) -> Column:
    """``www.example.org`` as ``org.example.www.``, so that subdomains begin with their domain."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _sweep(default: str):
    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each level of the stack: a reversed host, its rules by path, and the lengths of these paths."""
        stack: list[tuple[str, dict[str, tuple[str, str]], set[int]]] = []
        current = None
        for batch in batches:
            out: dict[str, list] = {name: [] for name in ("page_id", "host", "path", "rule", "verdict")}
            columns = ("range_no", "key", "is_url", "page_id", "host", "path", "verdict")
            for range_no, key, is_url, page_id, host, path, verdict in zip(
                *(batch.column(c).to_pylist() for c in columns), strict=True
            ):
                if range_no != current:
                    stack, current = [], range_no
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if not is_url:
                    if not stack or stack[-1][0] != key:
                        stack.append((key, {}, set()))
                    stack[-1][1][path] = (host + path, verdict)
                    stack[-1][2].add(len(path))
                    continue
                fitting = [
                    rules[path[:n]] for _, rules, lengths in stack for n in lengths if len(path) >= n and path[:n] in rules
                ]
                rule, verdict = max(fitting, key=lambda r: (len(r[0]), r[0]), default=(None, default))
                for name, value in zip(out, (page_id, host, path, rule, verdict), strict=True):
                    out[name].append(value)
            types = (pa.int64(), *[pa.string()] * 4)
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out.values(), types, strict=True)], list(out))

    return judged


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages`` (``page_id``, ``url``).

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all
    subdomains if the URL's path begins with its own; of several the longest wins, and
    of equally long ones the last by code point. ``rule`` is its host and path; where none fits it is null and the
    verdict is ``default``. A URL that is missing or has no ``://`` has an empty host
    and path. Repeated rows are judged one by one; other columns are ignored.
    """
    urls = pages.select(pages["page_id"], url_host(pages["url"]).alias("host"), url_path(pages["url"]).alias("path")).select(
        _reversed(F.col("host")).alias("key"), F.lit(1).alias("is_url"), "page_id", "host", "path", F.lit(None).cast("string").alias("verdict")
    )
    ruling = rules.select(F.lower("host").alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict").where(
        "host is not null and verdict is not null"
    ).select(_reversed(F.col("host")).alias("key"), F.lit(0).alias("is_url"), F.lit(None).cast("long").alias("page_id"), "host", "path", "verdict")
    order = ["key", "is_url", "path", "page_id"]
    dealt = staged(
        urls.unionByName(ruling).repartitionByRange(*order).withColumn("range_no", F.spark_partition_id()), "url-ranges"
    )
    # A range may begin inside rules of earlier ranges: they are those of the hosts above its first one.
    labels = F.split("first", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels) - 1), lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(".")))
    starts = dealt.groupBy("range_no").agg(F.min("key").alias("first")).select("range_no", F.explode(above).alias("key"))
    open_rules = ruling.join(starts, "key").select(*dealt.columns)
    return (
        dealt.unionByName(open_rules)
        .repartition("range_no")
        .sortWithinPartitions("range_no", *order)
        .mapInArrow(_sweep(default), JUDGED_SCHEMA)
    )
