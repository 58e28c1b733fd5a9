"""Repeated strings and passages against brute force over small made-up texts."""

import hashlib
import random
from collections import Counter

import pytest

from exprlab.llm.repeated_passages import remove_earlier_passages
from exprlab.llm.repeated_strings import remove_repeated_strings


def made_up_texts() -> list[tuple[int, str | None]]:
    """Texts with copies, near copies, shared passages, repeats inside a text and odd rows."""
    chance = random.Random(3)
    word = lambda: "".join(chance.choices("abcdeé", k=chance.randint(1, 7)))
    text = lambda n: "".join(word() + chance.choice("  \n\t") for _ in range(n))
    passages = [text(n) for n in (45, 49, 50, 51, 70, 150)]
    texts: list[str | None] = [None, "", " ", "a" * 1500, "a" * 700, "ab " * 300, text(3000)]
    for i in range(120):
        parts = [text(chance.randint(0, 120)) for _ in range(3)]
        parts.insert(1, chance.choice(passages)[chance.randint(0, 30):])
        parts.append(chance.choice(passages))
        texts.append("".join(parts))
    base = text(400)
    for _ in range(40):
        words = base.split(" ")
        for _ in range(chance.randint(0, 6)):
            words[chance.randrange(len(words))] = word()
        texts.append(" ".join(words))
    texts += texts[20:40]
    ids = list(range(len(texts)))
    chance.shuffle(ids)
    return list(zip(ids, texts))


def covered(starts: list[bool], size: int, window: int) -> list[bool]:
    gone = [False] * size
    for i, repeated in enumerate(starts):
        if repeated:
            gone[i:i + window] = [True] * window
    return gone


@pytest.fixture(scope="module")
def docs(spark):
    rows = made_up_texts()
    return rows, spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, block string")


def test_repeated_strings_match_brute_force(docs):
    rows, table = docs
    raw = {i: (t or "").encode() for i, t in rows}
    seen = Counter(t[k:k + 200] for t in raw.values() for k in range(len(t) - 199))
    want = {}
    for i, t in raw.items():
        gone = covered([seen[t[k:k + 200]] > 1 for k in range(len(t) - 199)], len(t), 200)
        spans = sum(1 for a, b in zip([False, *gone], gone) if b and not a)
        want[i] = (len(t), sum(gone), spans, bytes(c for c, g in zip(t, gone) if not g))
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_strings(table).collect()}
    assert found == want
    assert 0 < sum(x[1] for x in want.values()) < sum(x[0] for x in want.values())


def test_earlier_passages_match_brute_force(docs):
    rows, table = docs
    words = {i: (t or "").encode().split() for i, t in rows}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k:k + 50]), i)
    want = {}
    for i, w in words.items():
        gone = covered([first[tuple(w[k:k + 50])] < i for k in range(len(w) - 49)], len(w), 50)
        want[i] = (len(w), sum(gone), hashlib.sha256(b" ".join(x for x, g in zip(w, gone) if not g)).hexdigest())
    found = {r.doc_id: (r.n_words, r.n_removed, hashlib.sha256(r.kept).hexdigest())
             for r in remove_earlier_passages(table).collect()}
    assert found == want
    assert sum(x[1] for x in want.values()) > 1000


@pytest.mark.parametrize("operator", [remove_repeated_strings, remove_earlier_passages])
def test_empty_tables_and_rows_without_id(spark, operator):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert operator(empty).count() == 0
    odd = spark.createDataFrame([(None, "a b"), (None, None), (4, "c"), (4, "c")], "doc_id long, text string")
    assert sorted(bytes(r.kept) for r in operator(odd).collect()) == [b"", b"a b", b"c", b"c"]


def test_rows_without_id_remove_and_lose_no_passage(spark):
    passage = " ".join(f"w{i}" for i in range(80))
    rows = spark.createDataFrame([(None, passage), (None, passage), (4, passage), (9, passage)], "doc_id long, text string")
    found = sorted((str(r.doc_id), r.n_removed) for r in remove_earlier_passages(rows).collect())
    assert found == [("4", 0), ("9", 80), ("None", 0), ("None", 0)]
