"""Distinct sampled segmentations of texts into SentencePiece pieces.

Training on several segmentations of one text makes a model robust to how words
are cut. Sampling them independently mostly repeats the likeliest one. Here all
segmentations compete with Gumbel noise on their log-probability, and the best k
are a sample without replacement. Noise is drawn top-down: the best value of a
set of segmentations is drawn before its members are told apart, so a best-first
(A*) search emits the winners in order without listing the others.

No piece crosses from one word into the next, so a text's lattice is a chain of
small ones. Each winner splits its set by the first word that it cuts differently.
The words of many texts are sampled in one step, through tables of their lattices.

The value of the first loser gives each winner its chance of being included,
which weights it in estimates over all segmentations.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from itertools import chain
from math import exp, expm1, inf, log

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLES = 3
# Ways on that a worker keeps for the words it has met, before it starts afresh,
# the longest word kept, and the characters sampled in one step.
CACHED_WAYS = 2_000_000
LONGEST_CACHED = 64
STEP_CHARS = 300_000
CHAR_BITS = 21
# A run of word-start marks and the characters up to the next run. No piece
# holds a mark after another character, so none crosses from chunk to chunk.
CHUNK = re.compile("▁*[^▁]+|▁+")

SEGMENTATIONS = ("sample int, ids array<int>, log_probability double, inclusion double, restored boolean")


class PieceLattice:
    """Pieces of a model with log-probabilities, and the lattices of text chunks.

    Unigram models bring log-probabilities. BPE models only rank their pieces by
    merge order, which follows frequency; by Zipf's law the piece of rank r then
    has a probability in proportion to 1 / r.
    """

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = range(self.model.vocab_size())
        self.scores = [self.model.get_score(i) for i in pieces]
        ranked = all(s == int(s) for s in self.scores)
        lowest = min((s for s in self.scores if s > -1e8), default=0.0)
        total = log(sum(1 / r for r in range(1, len(self.scores) + 1)))
        if ranked:
            self.scores = [-log(1 - max(s, lowest)) - total for s in self.scores]
        self.ids = {self.model.id_to_piece(i): i for i in pieces
                    if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))}
        self.bytes = {int(self.model.id_to_piece(i)[1:-1], 16): i for i in pieces if self.model.is_byte(i)}
        self.lowest = min(self.scores)
        self.uncovered: dict[int, int] = {}
        self.vocabulary = len(pieces)
        self.expanded: list[tuple[int, ...]] = [(i,) for i in pieces]
        self._build_trie()
        self._forget()

    def _build_trie(self) -> None:
        """The pieces' characters as a trie: sorted (node, character) pairs, the nodes they lead to, nodes' pieces."""
        edges, ends = {}, {}
        for piece, i in self.ids.items():
            node = 0
            for char in piece:
                node = edges.setdefault(node << CHAR_BITS | ord(char), len(edges) + 1)
            ends[node] = i
        self.edges = np.array(sorted(edges), np.int64)
        self.targets = np.array([edges[e] for e in self.edges.tolist()], np.int64)
        self.ends = np.full(len(edges) + 1, -1, np.int64)
        self.ends[list(ends)] = list(ends.values())

    def _forget(self) -> None:
        """Start the tables of chunk lattices afresh.

        Every position of a chunk, its end included, is a node. A node has ``count``
        ways on from ``first``; the end has none. A way is a piece with its length in
        characters and its share of all segmentations from there on.
        """
        self.roots: dict[str, int] = {}
        self.first, self.count = array("q"), array("q")
        self.piece, self.length = array("q"), array("q")
        self.share, self.log_share = array("d"), array("d")

    def _unknown(self, char: int) -> int:
        """A number for the byte pieces of a character that no piece covers, or for the unknown id."""
        if char not in self.uncovered:
            self.uncovered[char] = len(self.scores)
            ids = tuple(self.bytes[b] for b in chr(char).encode()) if self.bytes else (self.model.unk_id(),)
            self.expanded.append(ids)
            self.scores.append(self.lowest * len(ids) if self.bytes else self.lowest - 10)
        return self.uncovered[char]

    def _add(self, chunks: list[str]) -> None:
        """Enter the lattices of chunks into the tables, all in one step."""
        if not chunks:
            return
        sizes = np.array([len(c) for c in chunks])
        codes = np.frombuffer("".join(chunks).encode("utf-32-le"), np.uint32).astype(np.int64)
        char_end = np.repeat(np.cumsum(sizes), sizes)
        # Follow the trie from every character at once, for as long as pieces go on.
        at, state, size, found = np.arange(len(codes)), np.zeros(len(codes), np.int64), 0, []
        while len(at):
            key = state << CHAR_BITS | codes[at + size]
            edge = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
            on = np.flatnonzero(self.edges[edge] == key)
            if not size:
                alone = np.ones(len(codes), bool)
                alone[on[self.ends[self.targets[edge[on]]] >= 0]] = False
                alone = np.flatnonzero(alone)
                found.append((alone, 1, np.array([self._unknown(c) for c in codes[alone].tolist()], np.int64)))
            at, state, size = at[on], self.targets[edge[on]], size + 1
            piece = self.ends[state]
            ends = piece >= 0
            found.append((at[ends], size, piece[ends]))
            on = at + size < char_end[at]
            at, state = at[on], state[on]
        # Long pieces first, as they are the likeliest; nodes by their distance from the chunk's end.
        found.reverse()
        at = np.concatenate([f[0] for f in found])
        length = np.repeat([f[1] for f in found], [len(f[0]) for f in found])
        piece = np.concatenate([f[2] for f in found])
        order = np.argsort((char_end[at] - at) * len(codes) + at, kind="stable")
        at, length, piece = at[order], length[order], piece[order]
        node = at + np.repeat(np.arange(len(chunks)), sizes)[at]
        begin = np.flatnonzero(np.diff(node, prepend=-1))
        n_ways = np.diff(begin, append=len(node))
        nodes, distance = node[begin], (char_end[at] - at)[begin]
        value, target = np.array(self.scores)[piece], node + length
        onward = np.zeros(len(codes) + len(chunks))
        levels = np.flatnonzero(np.diff(distance, prepend=-1, append=-1)).tolist()
        edges = np.append(begin, len(node))
        for a, b in zip(levels, levels[1:]):
            i, j = edges[a], edges[b]
            value[i:j] += onward[target[i:j]]
            onward[nodes[a:b]] = np.logaddexp.reduceat(value[i:j], begin[a:b] - i)
        log_share = value - np.repeat(onward[nodes], n_ways)
        share = np.exp(log_share)
        # From the others' share, a way that is almost certain keeps its distance from 1.
        sure = share > 0.5
        others = np.repeat(np.add.reduceat(np.where(sure, 0, share), begin), n_ways)
        log_share[sure] = np.log1p(-np.minimum(others[sure], 0.5))

        first, count = np.zeros(len(onward), np.int64), np.zeros(len(onward), np.int64)
        first[nodes], count[nodes] = begin + len(self.piece), n_ways
        starts = np.cumsum(sizes + 1) - sizes - 1 + len(self.first)
        self.roots.update(zip(chunks, starts.tolist()))
        for table, new in ((self.first, first), (self.count, count), (self.piece, piece), (self.length, length),
                           (self.share, share), (self.log_share, log_share)):
            table.frombytes(new.tobytes())

    def _walk(self, roots: np.ndarray, starts: np.ndarray, noise: np.ndarray) -> tuple[np.ndarray, ...]:
        """One random segmentation of each chunk.

        ``noise`` holds a uniform number for each character, those of a chunk from its
        start on. Returns the ways of all chunks in a row, their number and the
        log-probability per chunk.
        """
        taken, chance = np.zeros(len(roots), np.int64), np.zeros(len(roots))
        if not len(roots):
            return taken, taken, chance
        first, count, length = (np.frombuffer(x, np.int64) for x in (self.first, self.count, self.length))
        share, log_share = np.frombuffer(self.share), np.frombuffer(self.log_share)
        chunk, node, shift, steps = np.arange(len(roots)), roots, starts - roots, []
        while len(chunk):
            way = first[node]
            last, point = way + count[node] - 1, noise[node + shift] - share[way]
            on = np.flatnonzero((point >= 0) & (way < last))
            while len(on):
                way[on] += 1
                point[on] -= share[way[on]]
                on = on[(point[on] >= 0) & (way[on] < last[on])]
            steps.append((chunk, way))
            chance[chunk] += log_share[way]
            taken[chunk] += 1
            node = node + length[way]
            on = count[node] > 0
            chunk, node, shift = chunk[on], node[on], shift[on]
        begin = np.cumsum(taken) - taken
        path = np.empty(int(taken.sum()), np.int64)
        for step, (chunk, way) in enumerate(steps):
            path[begin[chunk] + step] = way
        return path, taken, chance

    def _unlike(self, root: int, known: list[list[int]]) -> tuple[list[dict[int, int]], list[float]]:
        """The tree of a chunk's known segmentations, and the share of unknown ones below each of its nodes."""
        nodes, tree = [root], [{}]
        for path in known:
            at = 0
            for way in path:
                if way not in tree[at]:
                    tree[at][way] = len(tree)
                    nodes.append(nodes[at] + self.length[way])
                    tree.append({})
                at = tree[at][way]
        left = [0.0] * len(tree)
        for at in range(len(tree) - 1, -1, -1):
            left[at] = sum(w for _, w in self._weights(nodes[at], tree[at], left))
        return tree, left

    def _weights(self, node: int, below: dict[int, int], left: list[float]) -> list[tuple[int, float]]:
        first = self.first[node]
        return [(way, self.share[way] * (left[below[way]] if way in below else 1.0))
                for way in range(first, first + self.count[node])]

    def _another(self, root: int, known: list[list[int]], draw) -> list[int]:
        """A random segmentation of a chunk that is none of the known ones."""
        tree, left = self._unlike(root, known)
        path, node, at = [], root, 0
        while self.count[node]:
            weights = self._weights(node, {} if at is None else tree[at], left)
            point = draw() * sum(w for _, w in weights)
            for way, weight in weights:
                if weight > 0:
                    pick = way
                    point -= weight
                    if point < 0:
                        break
            path.append(pick)
            node += self.length[pick]
            at = None if at is None else tree[at].get(pick)
        return path

    def _ids(self, path: np.ndarray) -> np.ndarray:
        """The piece ids of a row of ways."""
        if not len(path):
            return np.empty(0, np.int32)
        pieces = np.frombuffer(self.piece, np.int64)[path]
        sizes, begin, ids = self.spelled
        sizes, begin = sizes[pieces], begin[pieces]
        if len(pieces) < sizes.sum():
            begin = np.repeat(begin - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return ids[begin]

    def sample(self, texts: list[str], k: int, keys: list[str]) -> list[list[tuple[np.ndarray, float, float]]]:
        """Up to ``k`` distinct segmentations of each text: ids, log-probability given the text, inclusion chance."""
        if len(self.piece) > CACHED_WAYS:
            self._forget()
        cut = [CHUNK.findall(self.model.normalize(text)) for text in texts]
        new = [chunk for chunk in set().union(*cut) if chunk not in self.roots]
        self._add([chunk for chunk in new if len(chunk) <= LONGEST_CACHED])
        nodes, ways = len(self.first), len(self.piece)
        long = [chunk for chunk in new if len(chunk) > LONGEST_CACHED]
        self._add(long)
        sizes = np.array([len(ids) for ids in self.expanded[self.vocabulary:]], np.int64)
        sizes = np.concatenate([np.ones(self.vocabulary, np.int64), sizes])
        self.spelled = sizes, np.cumsum(sizes) - sizes, np.fromiter(chain.from_iterable(self.expanded), np.int32)
        searches = [_Search(self, chunks, key) for chunks, key in zip(cut, keys)]
        for missing in range(k, 0, -1):
            going = [search for search in searches if search.heap]
            if not going:
                break
            asked = [search.next_set() for search in going]
            sizes = np.cumsum([0, *(len(noise) for _, _, noise in asked)])
            path, taken, chance = self._walk(
                np.concatenate([roots for roots, _, _ in asked]),
                np.concatenate([starts + size for (_, starts, _), size in zip(asked, sizes)]),
                np.concatenate([noise for _, _, noise in asked]))
            chunk = way = 0
            for search, (roots, _, _) in zip(going, asked):
                own = taken[chunk:chunk + len(roots)]
                n = int(own.sum())
                search.settle(path[way:way + n], own, chance[chunk:chunk + len(roots)], missing)
                chunk, way = chunk + len(roots), way + n
        found = [search.winners_found() for search in searches]
        # Long chunks hardly come again.
        for chunk in long:
            del self.roots[chunk]
        del self.first[nodes:], self.count[nodes:]
        del self.piece[ways:], self.length[ways:], self.share[ways:], self.log_share[ways:]
        return found


class _Search:
    """Best-first search over the segmentations of one text.

    The heap holds disjoint sets: (minus the best value in it, a tie breaker, the
    winner whose chunks before ``chunk`` all members share, ``chunk``, the
    segmentations of that chunk that no member has).
    """

    def __init__(self, lattice: PieceLattice, chunks: list[str], key: str):
        self.lattice = lattice
        self.random = np.random.Generator(np.random.PCG64(
            int.from_bytes(blake2b(key.encode("utf-8", "surrogatepass"), digest_size=16).digest(), "little")))
        self.roots = np.fromiter(map(lattice.roots.__getitem__, chunks), np.int64, len(chunks))
        self.starts = np.zeros(len(chunks) + 1, np.int64)
        np.cumsum(np.fromiter(map(len, chunks), np.int64, len(chunks)), out=self.starts[1:])
        self.winners: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.order = 0
        self.heap = [(log(self.random.standard_exponential() or 1e-300), 0, None, 0, None)]

    def next_set(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Take the set with the best value; the chunks that its winner may cut freely, and their noise."""
        self.best, _, self.parent, self.chunk, known = heapq.heappop(self.heap)
        free = 0
        if self.parent is not None:
            if known is None:
                path, taken, _ = self.winners[self.parent]
                begin = int(taken[:self.chunk].sum())
                known = [path[begin:begin + taken[self.chunk]].tolist()]
            known = [*known, self.lattice._another(int(self.roots[self.chunk]), known, self.random.random)]
            free = self.chunk + 1
        self.known = known
        start = self.starts[free]
        return self.roots[free:], self.starts[free:-1] - start, self.random.random(int(self.starts[-1] - start))

    def settle(self, path: np.ndarray, taken: np.ndarray, chance: np.ndarray, missing: int) -> None:
        """Enter the winner of the set taken, and the sets that the others of it form."""
        lattice, free = self.lattice, 0
        if self.parent is not None:
            old_path, old_taken, old_chance = self.winners[self.parent]
            own, free = self.known[-1], self.chunk + 1
            path = np.concatenate([old_path[:int(old_taken[:self.chunk].sum())], own, path]).astype(np.int64)
            taken = np.concatenate([old_taken[:self.chunk], [len(own)], taken])
            chance = np.concatenate([old_chance[:self.chunk], [sum(lattice.log_share[w] for w in own)], chance])
        number = len(self.winners)
        self.winners.append((path, taken, chance))
        with np.errstate(divide="ignore"):
            mass = np.cumsum(chance) - chance + np.log(-np.expm1(chance))
            if free:
                mass = mass[self.chunk:]
                left = lattice._unlike(int(self.roots[self.chunk]), self.known)[1][0]
                mass[0] = chance[:self.chunk].sum() + (log(left) if left > 0 else -inf)
            # Gumbel noise for each set, cut off at the value of the winner.
            noise = np.log(self.random.standard_exponential(len(mass)))
            values = mass - np.logaddexp(mass + self.best, noise)
        shift = self.chunk if free else 0
        likely = np.flatnonzero(mass > -inf)
        if len(likely) > missing:
            likely = likely[np.argpartition(-values[likely], missing - 1)[:missing]]
        for i in likely.tolist():
            self.order += 1
            known = self.known if free and i == 0 else None
            heapq.heappush(self.heap, (-float(values[i]), self.order, number, i + shift, known))

    def winners_found(self) -> list[tuple[np.ndarray, float, float]]:
        loser = -self.heap[0][0] if self.heap else -inf
        found = []
        for path, _, chance in self.winners:
            total = float(chance.sum())
            inclusion = 1.0 if loser == -inf else -expm1(-exp(min(total - loser, 700.0)))
            found.append((self.lattice._ids(path), total, inclusion))
        return found


@lru_cache(maxsize=2)
def piece_lattice(path: str) -> PieceLattice:
    return PieceLattice(path)


def sample_segmentations(rows: DataFrame, keys: list[str], model_file: str, k: int = SAMPLES,
                         seed: int = 0) -> DataFrame:
    """``k`` distinct segmentations of each row's ``text``, the luckiest first (sample 1, 2, ...).

    Noise depends on ``seed`` and the row's keys alone, so a task that runs again
    draws the same samples, and repeated rows get equal ones. A text with fewer
    segmentations gives them all, each certain to be included; a null or empty
    text has one, without ids. Each is decoded again: ``restored`` tells whether
    its ids give back the text unchanged.
    """
    schema = ", ".join([*(f"`{k}` {rows.schema[k].dataType.simpleString()}" for k in keys), SEGMENTATIONS])

    def segment(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = piece_lattice(model_file)
        for batch in batches:
            step = batch["_text"].str.len().fillna(0).cumsum() // STEP_CHARS
            for _, part in batch.groupby(step, sort=False):
                found = lattice.sample([text or "" for text in part["_text"]], k,
                                       [f"{seed}:{row}" for row in part["_row"]])
                at = [i for i, samples in enumerate(found) for _ in samples]
                out = part[keys].iloc[at].reset_index(drop=True)
                out["sample"] = [j for samples in found for j in range(1, len(samples) + 1)]
                for c, name in enumerate(("ids", "log_probability", "inclusion")):
                    out[name] = [s[c] for samples in found for s in samples]
                out["restored"] = [lattice.model.decode(s[0].tolist()) == (text or "")
                                   for text, samples in zip(part["_text"], found) for s in samples]
                yield out

    row = F.to_json(F.struct(*[F.col(k).cast("string") for k in keys]))
    return rows.select(*keys, F.col("text").cast("string").alias("_text"), row.alias("_row")).mapInPandas(segment, schema)


def decode_segmentations(samples: DataFrame, model_file: str) -> DataFrame:
    """Add ``decoded``, the text that each row's ``ids`` stand for."""
    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        model = piece_lattice(model_file).model
        return pd.Series([None if x is None else model.decode([int(i) for i in x]) for x in ids])

    return samples.withColumn("decoded", decode("ids"))


def sampled_documents(spark, data_dir: str) -> DataFrame:
    """Three distinct segmentations of the whole text of every document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sample_segmentations(spark.read.parquet(f"{data_dir}/documents.parquet"), ["doc_id"], path)
