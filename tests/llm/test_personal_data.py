"""Personal data against plain patterns, and the words that give values away. All values are made up."""

from __future__ import annotations

import random
import re

import pytest

from dealcast.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text: str) -> tuple[dict[str, int], str]:
    found, counts = [], {}
    for no, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            valid = {
                "email": True,
                "ip": kind == "ip" and all(int(part) <= 255 for part in m[0].split(".")),
                "card": 14 <= len(digits) <= 19 and luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }[kind]
            if valid:
                found.append((m.start(), no, f"{kind}:{m.start()}:{m.end()}"))
                counts[kind] = counts.get(kind, 0) + 1
    return counts, ",".join(x[2] for x in sorted(found))


def made_up_texts() -> list[str | None]:
    pick = random.Random(9)
    parts = ["a@b.c", "_d@e.f", "@", ".", "1.2.3.4", "300.1.1.1", "0001.2.3.255", ".5", "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (30) 1234-5678", "+1", "+", "-", " ", "é", "😀", "\n", "x", "%", "7"]
    texts = ["".join(pick.choices(parts, k=pick.randint(1, 25))) for _ in range(600)]
    texts += [None, "", "😀é a.b@c-d.e.f_g@h.i", "a@b.c_d@e.f", "a" * 2000, "1" * 2000, "1.2.3.4 " * 3000]
    return texts


def test_values_match_plain_patterns(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, spans string, pattern int")
    got = {r.doc_id: r for r in personal_data.sanitise(docs.repartition(8)).drop("clean").collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        counts, spans = plain_spans(text or "")
        r = got[i]
        assert r.base_spans == spans, (i, (text or "")[:200])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [counts.get(k, 0) for k in PLAIN]
        assert r.spans == spans


def test_very_long_runs_take_linear_time(spark):
    texts = ["a" * 1_000_000, "1" * 1_000_000, "a." * 50_000 + "@" + "b." * 50_000 + "c", "+" + "1 (" * 300_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in personal_data.sanitise(docs).collect()}
    assert got == {0: "", 1: "", 2: "email:0:200002", 3: ""}


@pytest.fixture(scope="module")
def letters(spark):
    """Made-up letters: Quimby always stands by one address, Ambrose often, and one letter was copied with small edits."""
    pick = random.Random(4)
    word = lambda: "".join(pick.choices("abcdefghij", k=4))
    prose = lambda n: " ".join(word() for _ in range(n))
    rows = [f"{prose(12)} Quimby q@example.org {prose(12)}" for _ in range(6)]
    rows += [f"{prose(12)} Ambrose a@example.org {prose(12)}" for _ in range(8)] + [f"{prose(12)} Ambrose {prose(5)}" for _ in range(3)]
    copied = prose(24).split()
    for _ in range(10):
        copied[pick.randrange(24)] = word()
        rows.append(" ".join(copied[:12]) + " c@example.org " + " ".join(copied[12:]))
    rows += [prose(30) for _ in range(300)]
    return spark.createDataFrame(list(enumerate(rows + rows[:2])), "doc_id long, text string")


def test_words_that_give_a_value_away(letters):
    got = personal_data.sanitise(letters).where("spans like '%term%'").collect()
    texts = {r.doc_id: r.text for r in letters.collect()}
    named = {i for i, t in texts.items() if "Quimby" in t or "Ambrose" in t}
    assert {r.doc_id for r in got} == named
    for r in got:
        start, end = re.search(r"term:(\d+):(\d+)", r.spans).groups()
        assert texts[r.doc_id][int(start) : int(end)] in ("Quimby", "Ambrose")
        assert r.spans.count("term") == 1 and "@" not in r.clean
        assert ("<name>" in r.clean) == ("Ambrose" in texts[r.doc_id])
        assert "Quimby" not in r.clean and "Ambrose" not in r.clean


def test_no_documents(spark):
    assert personal_data.sanitise(spark.createDataFrame([], "doc_id long, text string")).count() == 0
