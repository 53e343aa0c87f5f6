"""Text operators against plain versions of the same rules, over small texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest

from dealcast.llm import (
    chat_format,
    exact_dedup,
    language_id,
    minhash,
    mixing,
    sentencepiece_codec,
    simhash,
    substring_dedup,
    token_counts,
    url_filters,
)
from dealcast.llm.common import staged

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "su", "ti") for b in ("ra", "den", "fo", "gul", "ß", "é")]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts: copies, edited copies, a shared passage, empty, missing, odd and long ones."""
    pick = random.Random(3)

    def prose(n: int) -> str:
        return " ".join(pick.choice(WORDS) for _ in range(n))

    base, passage = prose(200), prose(60)
    edited = base.split()
    edited[50] = "changed"
    rows = [base, base, " ".join(edited), prose(20) + passage, passage + prose(30), "", None, " \n\t", "a" * 350, "one", "A b  c\n d <s>"]
    rows += [prose(pick.randint(1, 80)) for _ in range(30)] + [prose(20_000)]
    return [(10 * i, text) for i, text in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with a source, a language that is sometimes missing, and columns named like results."""
    rows = [(i, t, None if i % 70 == 0 else f"s{i % 3}", None if i % 50 == 0 else "xx", "x", 1) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, kept string, size int")


def test_exact_groups(docs, texts):
    groups: dict[str, list[int]] = {}
    for i, text in texts:
        groups.setdefault(text or "", []).append(i)
    want = {(i, max(ids), len(ids), i == max(ids), sha(text)) for text, ids in groups.items() for i in ids}
    assert {tuple(row) for row in exact_dedup.exact_groups(docs, "largest").collect()} == want
    assert exact_dedup.keep_one_of_each(docs.union(docs)).count() == len(groups)


def test_a_group_of_copies_may_cover_several_ranges(spark):
    copies = spark.range(500).selectExpr("id as doc_id", "if(id < 450, 'same', cast(id as string)) as text")
    found = exact_dedup.exact_groups(copies).collect()
    assert {(r.keep_id, r.group_size) for r in found if r.doc_id < 450} == {(0, 450)}
    assert sum(r.kept for r in found) == 51


def test_removed_passages(docs, texts):
    seen, want = set(), {}
    for i, text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - 99):
            part = data[start : start + 100]
            if part in seen:
                gone[start : start + 100] = b"\1" * 100
            seen.add(part)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        want[i] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest())
    found = substring_dedup.remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found} == want


def check_near_duplicates(docs, texts):
    """Compare with links between all pairs of full sets, followed until nothing changes."""
    sets = {}
    for i, text in texts:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[j : j + 4]) for j in range(max(1, len(words) - 3))} if words else set()
    links = [(a, b) for a in sets for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    smallest, before = {i: i for i in sets}, None
    while smallest != before:
        before = dict(smallest)
        for a, b in links:
            smallest[a] = min(smallest[a], smallest[b])
    found = minhash.near_duplicates(docs, shingle_words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), smallest[i]) for i in sets}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    return smallest


def test_near_duplicates(docs, texts):
    check_near_duplicates(docs, texts)


def test_near_duplicates_in_a_crowd(spark):
    """Many made-up edits of one text share bands, but only some of them are alike enough."""
    pick = random.Random(8)
    base = [pick.choice(WORDS) for _ in range(300)]
    texts = []
    for i in range(3 * minhash.BLOCK):
        words = list(base)
        for place in pick.sample(range(300), pick.randint(3, 12)):
            words[place] = f"edit{i}x{place}"
        texts.append((i, " ".join(words)))
    smallest = check_near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), texts)
    assert minhash.BLOCK < len(set(smallest.values())) < len(texts)


def test_near_duplicates_at_a_low_threshold(spark):
    rows = []
    for pair in range(100):
        common = [f"p{pair}w{i}" for i in range(20)]
        rows += [(2 * pair + side, " ".join(common + [f"p{pair}s{side}w{i}" for i in range(10)])) for side in (0, 1)]
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=1, percent=50)
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i // 2 * 2 for i, _ in rows}


def test_fingerprints(docs, texts, spark):
    found = {r.doc_id: r for r in simhash.compare_with_edits(docs).collect()}
    for at, (i, text) in enumerate(texts):
        text, following = text or "", texts[(at + 1) % len(texts)][1] or ""
        quarter = len(text) // 4
        assert found[i].n_chars == len(text)
        assert found[i].edited_sha256 == sha(text[: len(text) - quarter] + following[:quarter])
    assert found[0].fingerprint == found[10].fingerprint and found[0].near_next == 1
    values = [r.fingerprint for r in found.values()]
    assert found[0].n_same >= 1 and all(r.n_same == values.count(r.fingerprint) - 1 for r in found.values())
    pick = random.Random(4)
    values = [pick.getrandbits(64) - (1 << 63) for _ in range(20)]
    values += [v ^ sum(1 << b for b in pick.sample(range(62), n)) for v in values for n in (1, 3, 4)]
    pairs = {(a, b) for a in values for b in values if a < b and bin((a ^ b) & ((1 << 64) - 1)).count("1") <= 3}
    near = simhash.near_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()
    assert sorted((r.a, r.b) for r in near) == sorted(pairs)


def test_languages(spark):
    pick = random.Random(5)
    of = {"aa": "the and of with house green".split(), "bb": "der und von mit haus grün".split()}
    rows = [(" ".join(pick.choices(of[lang], k=30)), lang) for lang in of for _ in range(150)]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"))
    fresh = [(" ".join(pick.choices(of[lang], k=20)), lang) for lang in of for _ in range(20)]
    found = language_id.identify(spark.createDataFrame([*fresh, (None, "und"), ("12 !", "und")], "text string, lang string"), model)
    assert all(r.lang_pred == r.row.lang and 0 <= r.score <= 1 for r in found.collect())


def test_copies_leave_a_language_its_training_texts(spark):
    pick = random.Random(7)
    of = {"aa": "the and of with house green".split(), "bb": "der und von mit haus grün".split()}
    rows = [(" ".join(pick.choices(of[lang], k=30)), lang) for lang in of for _ in range(100)]
    rows += [("12 !", "aa")] * 20_000
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"), sample_docs=200)
    assert all(model.predict(" ".join(pick.choices(of[lang], k=20)))[0] == lang for lang in of for _ in range(20))


def test_mixture(docs, texts):
    rows = mixing.plan_mixture(docs).collect()
    sizes = {i: len((text or "").split()) for i, text in texts}
    assert {r.row.doc_id: r.size for r in rows} == sizes
    targets = {r.row.source: (r.target, r.source_size) for r in rows}
    assert sum(t for t, _ in targets.values()) == pytest.approx(sum(sizes.values()))
    assert all(target <= 3 * size + 1e-6 for target, size in targets.values())
    assert all(len(r.shards) <= 3 for r in rows)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(len(r.shards) for r in rows)


def test_small_sources_meet_their_targets(spark):
    pick = random.Random(6)
    sources = [f"s{i:02}" for i in range(40) for _ in range(pick.randint(5, 50))]
    rows = [(i, "word " * pick.choice((1, 5, 20, 200)), source) for i, source in enumerate(sources)]
    plan = mixing.plan_mixture(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for source in set(sources):
        own = [r for r in plan if r.row.source == source]
        taken = sum(r.size * len(r.shards) for r in own)
        assert abs(taken - own[0].target) <= max(r.size for r in own) / 2 + 1e-6


def test_token_counts_and_pieces(docs, texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    file, model = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    tokenizer, pieces = Tokenizer.from_file(file), SentencePieceProcessor(model_file=model)
    counts = {i: len(tokenizer.encode(text or "", add_special_tokens=False)) for i, text in texts}
    found = token_counts.count_tokens(docs, file, piece_chars=1000).collect()
    assert {r.doc_id: r.n_tokens for r in found} == counts
    stored = staged(sentencepiece_codec.encode_documents(docs, model), "pieces")
    decoded = sentencepiece_codec.decode_documents(stored, model).collect()
    assert {r.doc_id: r.text for r in decoded} == {i: text or "" for i, text in texts}
    encoded = stored.collect()
    assert {r.doc_id: r.pieces for r in encoded} == {i: pieces.encode(text or "") for i, text in texts}
    assert all(r.lossless for r in encoded)


def unigram_model(byte_fallback: bool) -> bytes:
    """A small made-up unigram model. Its scores are eighths, so that sums are exact and ties are real ties."""
    from sentencepiece import sentencepiece_model_pb2

    model, pick = sentencepiece_model_pb2.ModelProto(), random.Random(1)
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = sentencepiece_codec.UNIGRAM, byte_fallback
    model.normalizer_spec.name, model.normalizer_spec.remove_extra_whitespaces = "identity", False
    model.pieces.add(piece="<unk>", score=0, type=2)
    for byte in range(256 if byte_fallback else 0):
        model.pieces.add(piece=f"<0x{byte:02X}>", score=0, type=6)
    for piece in "▁ a b c é ▁a ▁ab ab abc bc ca cab bca ▁abca aa aab éa bé ▁é".split():
        model.pieces.add(piece=piece, score=-pick.randint(8, 56) / 8)
    return model.SerializeToString()


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_best_paths_of_unigram_models(byte_fallback):
    from sentencepiece import SentencePieceProcessor

    model, pick = unigram_model(byte_fallback), random.Random(2)
    texts = ["", " ", "  a  b ", "漢字a", "漢 字", "abca" * 5_000]
    texts += ["".join(pick.choices("aaabbbccé 漢x", k=pick.randint(1, 40))) for _ in range(3_000)]
    codec, library = sentencepiece_codec.PieceCodec(model), SentencePieceProcessor(model_proto=model)
    encoded = codec.encode(texts)
    assert encoded == library.encode(texts)
    if byte_fallback:
        assert [codec.decode(pieces) for pieces in encoded] == texts


def test_judged_urls(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("org", "/fr/", "allow")]
    urls = ["http://A.example.net/en/1?x", "http://a.example.net/de", "http://net", "https://x.org/fr/#a", "http://xnet/", "none", None]
    want = ["example.net/en/", "net/", None, "org/fr/", None, None, None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_filters.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert [r.rule for r in sorted(found)] == want


def test_conversations_read_back(spark):
    # Made-up turns, some of which consist of the template's own marks.
    turns = [(1, 0, "user", "</s>[INST] a [/INST]"), (1, 1, "assistant", r"<\/s> é"), (2, 0, None, None), (2, 1, "assistant", "b</s>")]
    found = chat_format.read_conversations(
        chat_format.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    )
    for row in found.collect():
        own = [(role or "", text or "") for conv_id, _, role, text in turns if conv_id == row.conv_id]
        assert row.turns_sha256 == sha("".join(f"{role}\n{text}\n" for role, text in own))
        assert row.loss_sha256 == sha("".join(text for role, text in own if role == "assistant"))


def test_empty_tables(docs):
    none = docs.where("false")
    assert language_id.identify(none, language_id.train(none)).count() == 0
    for result in (
        exact_dedup.exact_groups(none),
        substring_dedup.remove_repeats(none),
        minhash.near_duplicates(none),
        simhash.compare_with_edits(none),
        mixing.plan_mixture(none),
    ):
        assert result.count() == 0
