import os
from collections import Counter, defaultdict
from math import exp

import pytest

from exprlab.llm.segmentation import PieceLattice, decode_segmentations, sample_segmentations, sampled_documents

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def lattice():
    return PieceLattice(MODEL)


def all_segmentations(lattice, text: str) -> dict[tuple, float]:
    """Every segmentation of a text with its share of the total weight, by plain recursion."""
    def ways(rest: str):
        if not rest:
            yield (), 0.0
        for n in range(1, len(rest) + 1):
            if rest[:n] in lattice.ids:
                piece = lattice.ids[rest[:n]]
                for ids, score in ways(rest[n:]):
                    yield (piece, *ids), score + lattice.scores[piece]
    found = {ids: exp(score) for ids, score in ways(lattice.model.normalize(text))}
    return {ids: weight / sum(found.values()) for ids, weight in found.items()}


def test_samples_follow_the_lattice(lattice):
    shares, draws = all_segmentations(lattice, "at the"), 8000
    first, estimate = Counter(), defaultdict(float)
    for samples in lattice.sample(["at the"] * draws, 3, [str(i) for i in range(draws)]):
        assert len({tuple(ids) for ids, _, _ in samples}) == 3
        first[tuple(samples[0][0])] += 1
        for ids, chance, inclusion in samples:
            assert exp(chance) == pytest.approx(shares[tuple(ids)], rel=1e-6)
            # Weighted by its inclusion, every segmentation counts once on average.
            estimate[tuple(ids)] += exp(chance) / inclusion / draws
    for ids, share in shares.items():
        assert first[ids] / draws == pytest.approx(share, abs=0.02)
    assert sum(estimate.values()) == pytest.approx(1, abs=0.02)


def test_few_segmentations_are_all_given(lattice):
    assert [(s[1], s[2]) for s in lattice.sample([""], 3, ["k"])[0]] == [(0.0, 1.0)]
    shares = all_segmentations(lattice, "ab")
    samples = lattice.sample(["ab"], len(shares) + 5, ["k"])[0]
    assert {tuple(ids) for ids, _, _ in samples} == set(shares) and all(s[2] == 1 for s in samples)


def test_samples_of_characters_without_pieces(lattice):
    # Line feeds and rare characters stand as bytes; their ids follow the pieces around them.
    texts = ["a\nb", "\n", "𒀀 at 𒀀\n", "漢字" * 100 + " at\n"]
    for text, samples in zip(texts, lattice.sample(texts, 3, ["k"] * 4)):
        assert samples and all(lattice.model.decode(ids.tolist()) == text for ids, _, _ in samples)
        assert len({tuple(ids) for ids, _, _ in samples}) == len(samples)


def test_samples_do_not_depend_on_the_texts_beside_them(lattice):
    texts = ["at the other end", "x" * 70 + " the", "", "an understanding"]
    together = lattice.sample(texts, 3, list("abcd"))
    for text, key, found in zip(texts, "abcd", together):
        alone = PieceLattice(MODEL).sample([text], 3, [key])[0]
        assert [(ids.tolist(), chance, inclusion) for ids, chance, inclusion in alone] == [
            (ids.tolist(), chance, inclusion) for ids, chance, inclusion in found]


def test_tables_without_texts(spark):
    empty = spark.createDataFrame([], "id long, text string")
    assert sample_segmentations(empty, ["id"], MODEL).count() == 0
    nulls = spark.createDataFrame([(1, None), (None, None)], "id long, text string")
    assert [(r["sample"], r.ids, r.restored) for r in sample_segmentations(nulls, ["id"], MODEL).collect()] == [(1, [], True)] * 2


def test_texts_decode_unchanged_and_draws_repeat(spark):
    texts = ["Hello  world\n", "", "naïve 漢字 🙂\t x", None, "word " * 20000]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, *texts])], "id long, text string, ids string")
    samples = sample_segmentations(rows.withColumn("id", rows.id % 5), ["id"], MODEL)
    found = defaultdict(set)
    for r in decode_segmentations(samples, MODEL).collect():
        assert r.decoded == (texts[r.id] or "")
        found[r.id, r["sample"]].add(tuple(r.ids))
    assert all(len(x) == 1 for x in found.values()) and len(found) > 10


def test_whole_documents_are_segmented_and_restored(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data}/documents.parquet").collect()}
    samples = decode_segmentations(sampled_documents(spark, data), MODEL).collect()
    assert {r.doc_id for r in samples} == set(texts)
    assert all(r.restored and r.decoded == texts[r.doc_id] for r in samples)


def test_a_text_that_does_not_come_back_is_marked(spark):
    # The word-start mark itself decodes to a space.
    rows = spark.createDataFrame([(1, "a b"), (2, "a▁b")], "id long, text string")
    assert {(r.id, r.restored) for r in sample_segmentations(rows, ["id"], MODEL).collect()} == {(1, True), (2, False)}
