"""Near-duplicate groups against brute force over small made-up texts."""

import random

import numpy as np

from exprlab.llm.near_duplicates import connected_groups, least_matches, near_duplicate_groups


def made_up_copies() -> dict[int, str | None]:
    chance = random.Random(8)
    word = lambda: "".join(chance.choices("abcdé", k=chance.randint(2, 6)))
    texts: list[str | None] = [None, "", " \n", "one", "One", "two words", "TWO  words", "two words more"]
    for size in (12, 60, 200, 500):
        base = [word() for _ in range(size)]
        for _ in range(40):
            copy = list(base)
            for _ in range(chance.randint(0, max(1, size // 25))):
                copy[chance.randrange(size)] = word()
            texts.append(chance.choice([" ", "\n"]).join(copy))
    texts += texts[30:60]
    ids = list(range(len(texts)))
    chance.shuffle(ids)
    return dict(zip(ids, texts))


def shingle_set(text: str | None, size: int) -> set:
    words = [bytes(c + 32 if 65 <= c <= 90 else c for c in w) for w in (text or "").encode().split()]
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_groups_match_brute_force(spark):
    texts = made_up_copies()
    sets = {i: shingle_set(t, 3) for i, t in texts.items()}
    component = {i: i for i in sets}

    def root(i: int) -> int:
        while component[i] != i:
            i = component[i]
        return i

    for i in sets:
        for j in sets:
            common = len(sets[i] & sets[j])
            if i < j and common and 100 * common >= 85 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                component[b] = a
    want = {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, component int")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(docs, 3, 85).collect()}
    assert found == want
    assert len({c for _, c, _ in want.values()}) > 20


def test_odd_tables(spark):
    odd = spark.createDataFrame([(None, "a b c"), (7, "a b c"), (7, "a b c"), (9, None)], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicate_groups(odd).collect())
    assert found == [(0, None, True), (7, 7, True), (7, 7, True), (9, 9, True)]
    assert near_duplicate_groups(odd.limit(0)).count() == 0


def test_long_chains_are_one_group(spark):
    order = np.random.default_rng(1).permutation(300).tolist()
    links = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    assert {r.component for r in connected_groups(spark, links).collect()} == {0}


def test_a_similar_pair_is_rarely_ruled_out():
    chance = np.random.default_rng(2)
    matches = chance.random((200_000, 80)) < 0.85
    for n, least in least_matches(0.85):
        assert (matches[:, :n].sum(axis=1) >= least).mean() > 0.9999
