"""Even shards, phrase collocations and spelling forms against brute-force versions."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from exprlab.llm import phrases, spelling
from exprlab.llm.hash_ring import deal_rows

# Made-up texts: common pairs, repeated rows, a null, an empty text and odd separators.
LINES = ["Red sky at night, sailor's delight", "red sky in the morning\tred  sky", "a b a b a b a b", None, "", ". ! ,",
         "the cat sat on the mat; the cat sat on the hat", "the dog sat on the mat\x0bthe cat sat", "Über den Wolken über den"]


def brute_collocations(rows, least, top):
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
        kept = [p for p, a in often.items()
                if not any(len(q) > len(p) and inside(p, q) and 100 * b >= 80 * a for q, b in often.items())]
        rows = []
        for p in kept:
            score, k = min((2000000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, sizes[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("small", [False, True])
def test_collocations_equal_brute_force(spark, monkeypatch, small):
    if small:  # containers burst, and subtrees leave the trie, after a few entries
        monkeypatch.setattr(phrases, "CONTAINER_ENTRIES", 3)
        monkeypatch.setattr(phrases, "TRIE_ENTRIES", 8)
        monkeypatch.setattr(phrases, "CHUNK_BYTES", 60)
        monkeypatch.setattr(phrases, "SHARED_WORDS", 2)
    rows = [(lang, text) for lang in ("en", None) for text in LINES for _ in range(3)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int")
    found = phrases.collocations(docs, least=3, reported=9)
    assert sorted(map(tuple, found.collect())) == brute_collocations(rows, 3, 9)


def test_trie_bursts_and_returns_all_counts(monkeypatch):
    monkeypatch.setattr(phrases, "CONTAINER_ENTRIES", 4)
    random = np.random.default_rng(1)
    first, tails = random.integers(1, 4, 500), random.integers(1, 9, 500) << 2 * phrases.ID_BITS | random.integers(0, 5, 500)
    trie = phrases.PhraseTrie()
    for part in np.array_split(np.arange(500), 7):
        trie.add(first[part], tails[part])
    assert trie.burst
    found = Counter()
    for keep in (30, 0):
        for word, tail, n in zip(*map(np.ndarray.tolist, trie.take(keep))):
            found[word, tail] += n
    assert found == Counter(zip(first.tolist(), tails.tolist()))


def test_no_documents_no_collocations(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def brute_forms(counts):
    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))
    rows, form = {}, {}
    for word, n in counts.items():
        others = sorted((-m, w) for w, m in counts.items() if near(w, word))
        form[word] = others[0][1] if others and -others[0][0] >= 2 * n else None
        rows[word] = len(others)
    out = []
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        out.append((word, form[word], root, n, rows[word], counts[form[word]] if form[word] else None))
    return sorted(out, key=lambda r: r[0])


@pytest.mark.parametrize("cell", [20_000, 5])
def test_spelling_forms_equal_brute_force(spark, monkeypatch, cell):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell)
    monkeypatch.setattr(spelling, "LEAF_WORDS", 3)
    random = np.random.default_rng(2)
    # Made-up words over few letters, so that many are near; one very long pair; anagrams.
    words = {"".join(random.choice(list("abcé"), random.integers(3, 7))) for _ in range(250)} | {"x" * 3000, "x" * 3001}
    counts = {w: int(random.integers(1, 200)) for w in words}
    table = spark.createDataFrame([(w, n, n) for w, n in counts.items()] + [(None, 5, 5)], "word string, n long, form int")
    found = sorted(map(tuple, spelling.spelling_forms(table).collect()), key=lambda r: r[0])
    assert found == brute_forms(counts)


def test_spellings_are_counted_in_whole_texts(spark):
    docs = spark.createDataFrame([("Hello hello, HELLO-world wörld WÖRLD",), (None,), ("",), ("world world",)], "text string")
    # Only A-Z change their case, so the capital Ö makes a word of its own.
    assert {tuple(r) for r in spelling.count_spellings(docs, least=1).collect()} == {
        ("hello", 3), ("world", 3), ("wörld", 1), ("wÖrld", 1)}
    assert spelling.spelling_forms(spelling.count_spellings(docs.limit(0))).count() == 0


def test_shards_are_even_and_few_rows_move(spark):
    # A third of the rows has no key, another third one key.
    rows = spark.range(3000).select(F.when(F.col("id") % 3 == 0, F.col("id")).when(F.col("id") % 3 == 1, F.lit(7)).alias("key"),
                                    F.col("id").alias("slot"), F.col("id").alias("arc"))
    dealt = deal_rows(rows, ["key"], shards=7).collect()
    assert sorted(r["arc"] for r in dealt) == list(range(3000))
    slots = defaultdict(list)
    for r in dealt:
        slots[r["shard"]].append(r["slot"])
    assert sorted(slots) == list(range(7)) and {len(s) for s in slots.values()} <= {428, 429}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())

    keys = spark.range(20_000)
    before = {r["id"]: r["shard"] for r in deal_rows(keys, ["id"], shards=10).collect()}
    after = {r["id"]: r["shard"] for r in deal_rows(keys, ["id"], shards=11).collect()}
    assert sum(before[i] != after[i] for i in before) < 0.25 * len(before)  # a plain remainder would move ten in eleven


def test_fewer_rows_than_shards_and_none(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "key int, shard string")
    assert sorted((r["shard"], r["slot"]) for r in deal_rows(rows, ["key"]).collect()) == [(0, 0), (1, 0), (2, 0)]
    assert deal_rows(rows.limit(0), ["key"]).count() == 0
