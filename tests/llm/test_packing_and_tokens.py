import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from exprlab.llm.packing import pack_documents, pack_lengths, place_vectors
from exprlab.llm.token_ids import WordIds
from exprlab.llm.token_rollup import commit_batch, current_totals, signed_counts

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made up: contractions, several alphabets, rare white space, control strings and combining marks.
TEXTS = [None, "", " ", "It's  the\nÉCOLE's 12345 déjà-vu!!", "a b c\x1cd ́e é", "<|endoftext|> x",
         "a<|endoftext|>b\n<|startoftext|><|ENDOFTEXT|>",
         "ΣΑΣ İI ǅ ﬁ 漢字 🙂🙂", "word " * 9000, "x" * 5000, "\t\ttab\r\nend "]


def plain_ids(text: str | None) -> list[int]:
    return Tokenizer.from_file(TOKENIZER).encode(text or "", add_special_tokens=False).ids


def test_word_ids_equal_the_ids_of_whole_texts():
    words = WordIds(TOKENIZER)
    for text in TEXTS:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == plain_ids(text)


def test_pieces_hold_every_id_once(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("start", F.lit("x"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, TOKENIZER).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc, text in enumerate(TEXTS):
        ids, at = np.array([*plain_ids(text), 2], "<u4"), 0
        for r in sorted(pieces[doc], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            at += r.length
            assert r.ids_crc32 == zlib.crc32(ids[r.start:at].tobytes())
        assert at == len(ids)
    for rows in sequences.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 4096 and at & (at - 1) == 0


@pytest.mark.parametrize("longest", [3, 300, 9000])
def test_limits_hold_together(longest):
    chance = random.Random(longest)
    lengths = [chance.randint(1, longest) for _ in range(700)]
    loss = [chance.randint(0, n) for n in lengths]
    placed = [0] * len(lengths)
    for pieces in pack_lengths(lengths, loss, tokens=4096, segments=64, loss_tokens=2048):
        size = sum(n for _, _, n in pieces)
        assert size <= 4096 and size & (size - 1) == 0 and len(pieces) <= 64
        assert sum(n * loss[doc] / lengths[doc] for doc, _, n in pieces) <= 2048 + 1e-6
        for doc, _, n in pieces:
            placed[doc] += n
    assert placed == lengths


def test_vectors_fill_bins_evenly():
    demands = np.array([[60, 1, 0], [60, 1, 0], [40, 1, 40], [40, 1, 40]], dtype=float)
    assert sorted(map(len, place_vectors(demands, np.array([100, 9, 50], dtype=float)))) == [2, 2]


def test_rollup_follows_changes_once(spark, tmp_path):
    store = str(tmp_path / "totals")
    schema = "source string, lang string, text string, sign int, tokens string"
    first = spark.createDataFrame([("a", "en", "one two", 1, ""), ("a", "en", "three", 1, ""), (None, None, None, 1, "")], schema)
    # A revision of "three", a delete and a new version of the tokenizer.
    second = spark.createDataFrame([("a", "en", "three", -1, ""), ("a", "en", "three four five", 1, ""),
                                    (None, None, None, -1, ""), ("b", "de", "zwei", None, "")], schema)
    for batch, rows in (("1", first), ("2", second), ("2", second), ("1", second), ("2", first), ("3", first.limit(0))):
        commit_batch(store, batch, signed_counts(rows, TOKENIZER, "v1"))
    # An attempt that wrote its sums and then failed.
    signed_counts(first, TOKENIZER, "v1").withColumn("attempt", F.lit("lost")).write.mode("append").parquet(f"{store}/sums")
    tokens = lambda *texts: sum(len(plain_ids(t)) for t in texts)
    found = {(r.source, r.lang, r.tokenizer_version): (r.documents, r.tokens, r.characters)
             for r in current_totals(spark, store).collect()}
    assert found == {("a", "en", "v1"): (2, tokens("one two", "three four five"), 22), ("b", "de", "v1"): (1, tokens("zwei"), 4)}
