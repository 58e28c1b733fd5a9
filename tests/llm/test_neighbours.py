import os

import numpy as np

from exprlab.llm.neighbours import embedding_neighbours, hadamard, nearest_neighbours


def test_recall_and_scores_on_the_embeddings(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = spark.read.parquet(f"{data}/embeddings.parquet").select("vec_id", "embedding").orderBy("vec_id").toPandas()
    unit = np.array(rows.embedding.tolist(), dtype=float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    ids = rows.vec_id.to_numpy()
    found = embedding_neighbours(spark, data).toPandas()
    hits, asked = 0, ids[ids % 50 == 0]
    for query in asked:
        cosines = unit @ unit[ids == query][0]
        cosines[ids == query] = -2
        own = found[found.query_id == query].sort_values("rank")
        assert np.allclose(own.score, [cosines[ids == v][0] for v in own.vec_id], atol=1e-12)
        hits += len(set(own.vec_id) & set(ids[np.lexsort((ids, -cosines))[:5]]))
    assert hits >= 0.9 * 5 * len(asked)


def test_ties_and_unusable_vectors(spark):
    same, nan = [1.0, 2.0, 3.0], float("nan")
    rows = [(i, same, 0) for i in range(40, 0, -1)] + [(7, same, 0), (50, [0.0] * 3, 0), (51, None, 0), (52, [1.0, nan, 0.0], 0),
                                                      (53, [1.0, None, 0.0], 0), (54, [1.0], 0), (None, same, 0), (55, [], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int")
    found = nearest_neighbours(table.where("vec_id in (3, 50, 51, 52, 53, 54, 55)"), table).collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in sorted(found, key=lambda r: r["rank"])] == [
        (3, k + 1, v) for k, v in enumerate([1, 2, 4, 5, 6])]
    assert nearest_neighbours(table.limit(0), table).count() == 0


def test_every_query_gets_its_rows(spark):
    chance = np.random.default_rng(5)
    # A tight cluster with outliers beside it, and a few vectors of another length.
    cluster = chance.normal(size=64) + 0.01 * chance.normal(size=(300, 64))
    vectors = [*cluster, *chance.normal(size=(20, 64)), *chance.normal(size=(4, 32))]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(table.where("vec_id >= 300"), table).toPandas()
    for query in range(300, 324):
        own = found[found.query_id == query].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 6 if query < 320 else 4))
    small = table.where("vec_id between 300 and 305")
    found = nearest_neighbours(small, small).toPandas()
    unit = np.array(vectors[300:306]) / np.linalg.norm(vectors[300:306], axis=1, keepdims=True)
    for query, own in found.sort_values("rank").groupby("query_id"):
        cosines = unit @ unit[query - 300]
        assert own.vec_id.tolist() == [300 + i for i in np.argsort(-cosines) if 300 + i != query]
    assert found.query_id.nunique() == 6


def test_rotation_keeps_lengths():
    rows = np.random.default_rng(0).random((5, 16))
    turned = hadamard(rows)
    assert np.allclose(turned @ turned.T, rows @ rows.T)
    assert np.allclose(hadamard(turned), rows)
