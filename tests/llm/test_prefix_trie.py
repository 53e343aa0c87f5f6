"""The prefix trie against a plain version that lists every prefix of every conversation."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from dealcast.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, saved int"


def plain_trie(rows: list[tuple], more_ids: list[int]) -> set[tuple]:
    turns = defaultdict(list)
    for i in more_ids:
        turns[i] = []
    for i, turn, role, text, *_ in rows:
        if i is not None:
            turns[i].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {i: tuple(t[2:] for t in sorted(own)) for i, own in turns.items()}
    members = defaultdict(list)
    for i, path in sorted(paths.items()):
        for d in range(len(path) + 1):
            members[path[:d]].append(i)
    out = set()
    for node, ids in members.items():
        below = [m for m in members if m[: len(node)] == node]
        children = [m for m in below if len(m) == len(node) + 1]
        leaves = [m for m in below if not any(len(x) == len(m) + 1 and x[: len(m)] == m for x in below)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m)
        ends = ",".join(str(i) for i in ids if paths[i] == node)
        parent = members[node[:-1]][0] if node else None
        sha = hashlib.sha256(ends.encode()).hexdigest()
        out.add((ids[0], len(node), parent, len(ids), len(children), len(leaves), saved, sha))
    return out


def made_up_turns() -> list[tuple]:
    """Made-up chats: shared openings, a crowd of equal ones, missing values, repeated rows and ties."""
    pick = random.Random(5)
    rows = []
    for i in range(-3, 60):
        rows += [(i, t, "user" if t % 2 == 0 else "assistant", pick.choice(["hi", "héllo 😀", "ok"]), "x", 1) for t in range(pick.randint(1, 6))]
    for i in range(5000, 5300):
        rows += [(i, 0, "user", "same", None, None), (i, 1, "assistant", "answer", None, None)]
    rows += [(70, None, None, None, "x", 1), (70, 0, "user", "", "x", 1), (71, None, "", "", "x", 1), (None, 0, "user", "no id", "x", 1)]
    rows += [(72, 0, "user", "b", "x", 1), (72, 0, "user", "a", "x", 1), (72, 0, "user", "a", "x", 1)]
    return rows + [(73, t, "user", f"turn {t}" * 50, "x", 1) for t in range(300)]


def as_tuples(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def test_every_node_matches_the_plain_trie(spark):
    rows, more = made_up_turns(), [73, 900, 901]
    trie = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(i,) for i in more], "conv_id long"))
    got = as_tuples(trie)
    assert len(got) == len(set(got))
    assert set(got) == plain_trie(rows, more)


def test_a_full_sketch_changes_no_result(spark):
    rows = made_up_turns()
    trie = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), most_cells=64)
    assert set(as_tuples(trie)) == plain_trie(rows, [])


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
