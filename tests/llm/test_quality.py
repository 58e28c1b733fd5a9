import os
import re
from collections import Counter

import numpy as np
import pytest

from exprlab.llm.boosting import fit_boosted_trees
from exprlab.llm.quality import judge_documents, text_statistics

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str) -> list[int]:
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)]


# Made up: repeats, symbols, unusual white space and characters of several bytes.
@pytest.mark.parametrize("text", [
    "", " \n\t", "a", "a a a a a a", "a b c d e f a b c d e", "x y z w", "é# ** $% &|<>\n\né# **\n é# **",
    "🙂 b\n🙂 b\n\n \n🙂 b", "one two three four five\x0bsix " * 9, " ".join(map(str, range(9000))) + " 1 2 3 4 5 6"])
def test_counts_match_a_plain_count(text):
    assert text_statistics(text)[0] == plain_counts(text)


def test_bound_features_keep_their_direction():
    chance = np.random.default_rng(4)
    rows = chance.random((3000, 3))
    good = (np.sin(rows[:, 0] * 9) + rows[:, 1] > 0.8).astype(float)
    line = np.repeat(chance.random((50, 1, 3)), 40, axis=1)
    line[:, :, 0] = np.linspace(0, 1, 40)
    for way in (1, -1):
        scores = fit_boosted_trees(rows, good, {0: way}).log_odds(line.reshape(-1, 3)).reshape(50, 40)
        assert (np.diff(scores, axis=1) * way >= -1e-12).all()
    free = fit_boosted_trees(rows, good)
    assert ((free.log_odds(rows) > 0) == good).mean() > 0.97


def test_held_out_documents(spark):
    """Fit on the labels of even documents, judge the odd ones."""
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{data}/{t}.parquet") for t in ("documents", "labels"))
    both = judge_documents(docs, labels.where("doc_id % 2 = 0")).join(labels, "doc_id").where("doc_id % 2 = 1").toPandas()
    good = both[both.quality == 1]
    bad = both[both.quality == 0]
    assert good.kept[~good.base_failed].mean() > 0.98
    assert bad.kept.mean() < 0.1


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None), (1, ""), (2, "word " * 3), (2, "word " * 3)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.kept for r in judge_documents(docs, labels).collect()] == [False] * 4
    assert judge_documents(docs.limit(0), labels).count() == 0
