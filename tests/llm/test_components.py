"""Groups of linked documents, also along chains as successive revisions of one page form them."""

from __future__ import annotations

import random

from dealcast.llm import minhash


def found(spark, links):
    rows = minhash.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len({r["doc_id"] for r in rows}) == len(rows)
    return {r["doc_id"]: r["component"] for r in rows}


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    written = []
    staged = minhash.staged
    monkeypatch.setattr(minhash, "staged", lambda df, purpose: (written.append(purpose), staged(df, purpose))[1])
    assert found(spark, [(i, i + 1) for i in range(7, 1007)]) == {i: 7 for i in range(7, 1008)}
    assert written.count("moves") <= 30


def test_every_kind_of_group(spark):
    """Against a search from every id: random links, a star around its largest id, repeats and loops."""
    chance = random.Random(3)
    links = [(chance.randrange(300), chance.randrange(300)) for _ in range(170)]
    links += [(999, i) for i in range(900, 940)] + [(900, 999), (900, 999), (-5, -4), (50, 50)]
    near: dict[int, set[int]] = {}
    for a, b in links:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    wanted: dict[int, int] = {}
    for start in sorted(near):
        open_ids = [start]
        while open_ids:
            one = open_ids.pop()
            if one not in wanted:
                wanted[one] = start
                open_ids += near[one]
    assert found(spark, links) == wanted


def test_no_links(spark):
    assert found(spark, []) == {}
    assert found(spark, [(4, 4)]) == {}
