"""Token counts of whole texts, as a tokenizer file's own library gives them.

Long texts are cut at spaces where a byte-level tokenizer always starts a new
token, so the counts of the pieces add up to the count of the text. Pieces are
encoded in batches of about equal bytes and only their lengths are kept.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from dealcast.llm.common import id_and_text

# A single space between visible characters; byte-level BPE joins it to the word behind it.
SAFE_BOUNDARY = re.compile(r"(?<=\S)(?= \S)")

# How byte-level BPE cuts a text into words before it merges bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

COUNTS_SCHEMA = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes in order
    for the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def merge_ranks(spec: dict) -> dict[bytes, int] | None:
    """Vocabulary of a byte-level BPE file by bytes, if its ids follow the order of its merges.

    In that case merging whichever pair has the smallest id gives the same tokens
    as going through the list of merges. None: the file is of another kind.
    """
    model, splitter = spec["model"], spec.get("pre_tokenizer") or {}
    plain = model.get("type") == "BPE" and not any(
        model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")
    )
    by_words = splitter.get("type") == "ByteLevel" and splitter.get("use_regex") and not splitter["add_prefix_space"]
    if not (plain and by_words) or spec.get("normalizer"):
        return None
    made = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if any(a >= b for a, b in zip(made, made[1:], strict=False)):
        return None
    special = {t["content"] for t in spec["added_tokens"]}
    byte = byte_characters()
    return {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if token not in special}


def batch_counter(tokenizer_file: str) -> Callable[[list[str]], list[int]]:
    """A function that counts the tokens of each text of a list.

    ``tiktoken`` does the merging where the file allows it, several times faster
    than ``tokenizers``, which serves every other file.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    ranks, added = merge_ranks(spec), spec["added_tokens"]
    if ranks and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
        import tiktoken

        special = {t["content"]: t["id"] for t in added}
        encoding = tiktoken.Encoding(
            os.path.basename(tokenizer_file), pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special
        )
        return lambda texts: [len(encoding.encode(text, allowed_special="all")) for text in texts]
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def pieces(text: str, size: int) -> Iterator[str]:
    """``text`` in pieces of ``size`` characters or little more, cut at safe boundaries only."""
    start = 0
    while len(text) - start > size:
        cut = SAFE_BOUNDARY.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def count_tokens(
    docs: DataFrame, tokenizer_file: str, limit: int = 512, piece_chars: int = 1 << 16, batch_chars: int = 1 << 20
) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every row of ``docs``.

    ``tokenizer_file`` is a byte-level BPE file of the ``tokenizers`` library,
    readable on every executor. No begin, end or padding tokens are added; a
    special token's string inside a text counts as that token. A missing or
    empty text has 0 tokens. Repeated rows are counted one by one; other
    columns are ignored, whatever their names.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = batch_counter(tokenizer_file)
        for batch in batches:
            texts = batch.column("text")
            n_tokens, n_bytes = [0] * len(texts), [0] * len(texts)
            waiting: list[str] = []
            owners: list[int] = []
            size = 0

            def encode(waiting=waiting, owners=owners, n_tokens=n_tokens) -> None:
                for row, n in zip(owners, count(waiting), strict=True):
                    n_tokens[row] += n
                waiting.clear()
                owners.clear()

            for row, value in enumerate(texts):
                n_bytes[row] = value.as_buffer().size
                for piece in pieces(value.as_py(), piece_chars):
                    waiting.append(piece)
                    owners.append(row)
                    size += len(piece)
                    if size >= batch_chars:
                        encode()
                        size = 0
            encode()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(n_bytes, pa.int64()),
                    pa.array(n_tokens, pa.int64()),
                    pa.array([n > limit for n in n_tokens], pa.bool_()),
                ],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return id_and_text(docs).mapInArrow(counts, COUNTS_SCHEMA)
