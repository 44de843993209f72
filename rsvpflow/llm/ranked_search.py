"""Rank documents by the weighted terms they share with short query texts, through a tree of shared term sequences.

Each document is reduced to the terms that occur in a query, most frequent first.  Sorted, these
sequences form a tree: documents that begin alike share a path.  A subtree's largest term counts
and smallest length factor bound the score of all its documents, so a depth-first search leaves
out every subtree that cannot beat the best ones already found for a query.  Tasks build trees of
their own documents; only their best ones per query are shuffled.
"""

from __future__ import annotations

import math
from bisect import insort
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.pandas.types import to_arrow_type

from rsvpflow.llm.components import stored
from rsvpflow.llm.shingles import PLAIN_WORDS, word_lists
from rsvpflow.llm.texts import map_slices

#: Bytes of query text that are searched for at a time.
QUERY_BYTES = 1 << 20
#: Term counts in one tree, and documents in a subtree that are scored without going deeper.
TREE_TERMS, LEAF = 1 << 21, 16


def term_counts(text: bytes | None) -> Counter:
    """How often each term occurs: runs of ASCII letters and digits and of all characters beyond ASCII, A to Z in lower case."""
    found: Counter = Counter()
    for words in word_lists(text or b"", PLAIN_WORDS):
        found.update(words)
    return found


def query_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple]]:
    """(id, term counts) of the queries, in lists from about QUERY_BYTES each."""
    block, size = [], 0
    for r in items.select(id_col, F.col(text_col).cast("binary")).toLocalIterator():
        block.append((r[0], term_counts(r[1])))
        size += len(r[1] or b"")
        if size >= QUERY_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def query_terms(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """id, n (all terms of the document), terms (numbers of those in vocabulary) and counts."""
    def work(batch: pa.RecordBatch) -> dict:
        out = {"id": batch.column(0), "n": [], "terms": [], "counts": []}
        for text in batch.column(1).to_pylist():
            found = term_counts(text)
            known = [t for t in found if t in vocabulary]
            out["n"].append(found.total())
            out["terms"].append([vocabulary[t] for t in known])
            out["counts"].append([found[t] for t in known])
        return out

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return map_slices(rows, f"id {kind}, n long, terms array<int>, counts array<long>", work)


def weight(documents: int, holding: int) -> int:
    """What a term is worth that so many of all documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def gain(count: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a weight is multiplied by: it rises with the count and falls with the length factor."""
    return 1_000_000_000 * count // np.maximum(1000 * count + 12 * length, 1)


class Queries:
    """Weighted terms of several queries, one query after another."""

    def __init__(self, which: np.ndarray, starts: np.ndarray, terms: np.ndarray, weights: np.ndarray):
        self.which, self.starts, self.terms, self.weights = which, starts, terms, weights

    @classmethod
    def of(cls, queries: Iterable[dict[int, int]]) -> Queries:
        """From the weight of each term of every query; queries without terms are left out."""
        known = [(i, q) for i, q in enumerate(queries) if q]
        lengths = [len(q) for _, q in known]
        return cls(np.array([i for i, _ in known], np.int64), np.cumsum([0, *lengths[:-1]]) if known else np.zeros(0, np.int64),
                   np.array([t for _, q in known for t in q], np.int64), np.array([w for _, q in known for w in q.values()], np.int64))

    def scores(self, gains: np.ndarray) -> np.ndarray:
        """Scores for rows of gains by term: (row, query)."""
        return np.add.reduceat(gains[:, self.terms] * self.weights, self.starts, axis=1)

    def only(self, wanted: np.ndarray) -> Queries:
        """The queries that wanted marks."""
        if wanted.all():
            return self
        lengths = np.diff(self.starts, append=len(self.terms))
        terms = np.repeat(wanted, lengths)
        starts = np.cumsum(lengths[wanted]) - lengths[wanted]
        return Queries(self.which[wanted], starts, self.terms[terms], self.weights[terms])


class Leaders:
    """The best k documents of every query so far; equal scores by ascending id."""

    def __init__(self, queries: int, k: int):
        self.k, self.best = k, [[] for _ in range(queries)]
        self.needed = np.ones(queries, np.int64)  # the least score that may still matter

    def add(self, query: int, score: int, doc_id) -> None:
        best = self.best[query]
        insort(best, (-score, doc_id is None, doc_id))
        del best[self.k:]
        if len(best) == self.k:
            self.needed[query] = -best[-1][0]


class TermTree:
    """Documents sorted by their terms, most frequent first: a path they share is a range of them, divided into subtrees."""

    def __init__(self, ids: list, lengths: np.ndarray, sequences: list[np.ndarray], counts: list[np.ndarray], terms: int):
        keys = [s.astype(">u4").tobytes() for s in sequences]
        order = sorted(range(len(keys)), key=keys.__getitem__)
        self.ids, self.lengths = [ids[i] for i in order], lengths[order]
        self.sequences = np.concatenate([sequences[i] for i in order])
        self.counts = np.concatenate([counts[i] for i in order])
        self.ends = np.cumsum([0, *(len(sequences[i]) for i in order)])
        self.terms = terms
        self.ranges, self.below = [(0, len(ids))], []
        for low, high in self.ranges:  # grows on the way
            starts = self.branches(low, high) if high - low > LEAF else []
            self.below.append(range(len(self.ranges), len(self.ranges) + len(starts)))
            self.ranges += zip(starts, [*starts[1:], high])
        self.most: list = [None] * len(self.ranges)
        for node in reversed(range(len(self.ranges))):
            self.most[node] = self.maxima(node)

    def part(self, low: int, high: int) -> slice:
        return slice(self.ends[low], self.ends[high])

    def maxima(self, node: int) -> tuple[np.ndarray, np.ndarray]:
        """The terms in a subtree, and the largest count of each."""
        most = np.zeros(self.terms, np.int64)
        for child in self.below[node]:
            terms, counts = self.most[child]
            most[terms] = np.maximum(most[terms], counts)
        if not self.below[node]:
            part = self.part(*self.ranges[node])
            np.maximum.at(most, self.sequences[part], self.counts[part])
        terms = np.flatnonzero(most)
        return terms, most[terms]

    def bound(self, node: int) -> np.ndarray:
        """Gains by term that no document in a subtree exceeds."""
        (low, high), (terms, counts) = self.ranges[node], self.most[node]
        out = np.zeros((1, self.terms), np.int64)
        out[0, terms] = gain(counts, self.lengths[low:high].min())
        return out

    def gains(self, low: int, high: int) -> np.ndarray:
        """Gains by term of each document in a range."""
        part = self.part(low, high)
        row = np.repeat(np.arange(high - low), np.diff(self.ends[low:high + 1]))
        out = np.zeros((high - low, self.terms), np.int64)
        out[row, self.sequences[part]] = gain(self.counts[part], self.lengths[low + row])
        return out

    def branches(self, low: int, high: int) -> list[int]:
        """Where the subtrees begin that lie below the path which all documents in a range share; none if they are alike."""
        first, last = self.sequences[self.part(low, low + 1)], self.sequences[self.part(high - 1, high)]
        n = min(len(first), len(last))
        differ = np.flatnonzero(first[:n] != last[:n])
        at = self.ends[low:high] + (differ[0] if len(differ) else n)
        ended = at >= self.ends[low + 1:high + 1]
        following = np.where(ended, -1, self.sequences[np.minimum(at, len(self.sequences) - 1)])
        starts = np.flatnonzero(np.diff(following, prepend=-2))
        return (low + starts).tolist() if len(starts) > 1 else []

    def search(self, queries: Queries, leaders: Leaders) -> int:
        """Offer the leaders every document that may belong to them; returns how many scores that took."""
        scored, waiting = 0, [(0, queries)]
        while waiting:
            node, asked = waiting.pop()
            asked = asked.only(asked.scores(self.bound(node))[0] >= leaders.needed[asked.which])
            if not len(asked.which):
                continue
            waiting += [(child, asked) for child in reversed(self.below[node])]
            low, high = self.ranges[node]
            for a in range(low, high if not self.below[node] else low, LEAF):
                b = min(a + LEAF, high)
                scores = asked.scores(self.gains(a, b))
                for row, column in zip(*np.nonzero(scores >= leaders.needed[asked.which])):
                    leaders.add(asked.which[column], int(scores[row, column]), self.ids[a + row])
                scored += scores.size
        return scored


def best_documents(rows: DataFrame, queries: Queries, n_queries: int, rank: np.ndarray, k: int) -> DataFrame:
    """query, doc_id and score of the best k documents of every task; rank orders the terms by frequency."""
    kind = rows.schema["id"].dataType

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[TermTree]:
        ids, lengths, sequences, counts, size = [], [], [], [], 0
        for batch in batches:
            starts = batch.column(2).offsets.to_numpy()
            terms, found = rank[batch.column(2).values.to_numpy()], batch.column(3).values.to_numpy()
            ids += batch.column(0).to_pylist()
            lengths.append(batch.column(1).to_numpy())
            for a, b in zip(starts[:-1], starts[1:]):
                order = np.argsort(terms[a:b])
                sequences.append(terms[a:b][order])
                counts.append(found[a:b][order])
            size += starts[-1] - starts[0]
            if size >= TREE_TERMS:
                yield TermTree(ids, np.concatenate(lengths), sequences, counts, len(rank))
                ids, lengths, sequences, counts, size = [], [], [], [], 0
        if ids:
            yield TermTree(ids, np.concatenate(lengths), sequences, counts, len(rank))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaders = Leaders(n_queries, k)
        for tree in trees(batches):
            tree.search(queries, leaders)
        found = [(query, *row) for query, best in enumerate(leaders.best) for row in best]
        yield pa.RecordBatch.from_pydict({
            "query": pa.array([f[0] for f in found], pa.int32()), "doc_id": pa.array([f[3] for f in found], to_arrow_type(kind)),
            "score": pa.array([-f[1] for f in found], pa.int64())})

    return rows.mapInArrow(work, f"query int, doc_id {kind.simpleString()}, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, doc_id_col: str = "doc_id", item_id_col: str = "item_id",
                   text_col: str = "text") -> DataFrame:
    """The best k documents for every item: item id, rank (from 1), document id and score, which is above 0.

    A term counts more the fewer documents hold it, the more often the document has it, and the shorter
    the document is.  Equal scores are ranked by ascending id.  A null text has no terms.  Each row of
    either table counts on its own, also if it repeats another's id.
    """
    item_kind, doc_kind = (t.schema[c].dataType.simpleString() for t, c in ((items, item_id_col), (docs, doc_id_col)))
    found = docs.sparkSession.createDataFrame([], f"item_id {item_kind}, rank int, doc_id {doc_kind}, score long")
    for block in query_blocks(items, item_id_col, text_col):
        vocabulary = {t: i for i, t in enumerate(sorted(set().union(*[terms for _, terms in block])))}
        rows = stored(query_terms(docs, vocabulary, doc_id_col, text_col), "query-terms")
        documents, terms = rows.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
        holding = np.zeros(len(vocabulary), np.int64)
        for r in rows.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[r["term"]] = r["count"]
        rank = np.empty(len(vocabulary), np.int64)
        rank[np.argsort(-holding, kind="stable")] = np.arange(len(rank))
        queries = Queries.of(
            {int(rank[vocabulary[t]]): n * weight(documents, int(holding[vocabulary[t]])) for t, n in q.items() if holding[vocabulary[t]]}
            for _, q in block)
        length = F.expr(f"75 + (25 * n * {documents}L) div {max(terms, 1)}L").alias("length")
        best = best_documents(rows.where(F.size("terms") > 0).select("id", length, "terms", "counts"), queries, len(block), rank, k)
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last()))
        names = docs.sparkSession.createDataFrame(
            [(i, item_id) for i, (item_id, _) in enumerate(block)], f"query int, item_id {item_kind}")
        ranked = best.withColumn("rank", place).where(F.col("rank") <= k).join(F.broadcast(names), "query")
        found = found.union(ranked.select("item_id", "rank", "doc_id", "score"))
    return found.toDF(item_id_col, "rank", doc_id_col, "score")
