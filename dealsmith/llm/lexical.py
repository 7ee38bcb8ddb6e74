"""Exact ranked search: the documents with the best lexical scores for each of a set of queries.

A document's score is the sum of its weights for the query's terms, where rare terms and frequent
occurrences weigh more and long documents less.  Documents are searched in batches.  In each batch a
term's posting list is ordered by the similarity of its documents and cut into blocks.  A block's
summary is the largest weight that any of its documents has for each term, so a query's score
against the summary is a bound for all documents in it.

Lists are taken from the heaviest term to the lightest.  A block is skipped only if its bound is below
the score that a document needs to be among the best so far, and a query is done with a batch once all
its remaining terms together cannot reach that score.  All other blocks are scored in full.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealsmith.llm.common import saved

# Everything but ASCII letters, ASCII digits and characters beyond ASCII parts terms.
PARTS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))
BATCH_DOCS = 8192
BLOCK_DOCS = 32
CLUSTERS = 128
DIMENSIONS = 8
QUERY_ROWS = 1024
VECTOR = "doc_id bigint, n_terms bigint, terms array<int>, counts array<bigint>"
FOUND = "query int, doc_id bigint, score bigint"


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order, A to Z in lower case."""
    return text.translate(PARTS).lower().split()


def term_vectors(batches: Iterator[pa.RecordBatch], numbers: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """The length of each document and how often it has each of the numbered terms."""
    for batch in batches:
        lengths, terms, counts = [], [], []
        for text in batch["text"]:
            words = terms_of(text.as_buffer().to_pybytes())
            lengths.append(len(words))
            held = Counter(words)
            known = numbers.keys() & held.keys()
            terms.append([numbers[t] for t in known])
            counts.append([held[t] for t in known])
        columns = [batch["doc_id"], pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_terms", "terms", "counts"])


class Queries:
    """Queries as columns of a table of terms, each with its best documents so far."""

    def __init__(self, queries: list[list[int]], terms: int, k: int) -> None:
        self.k = k
        self.table = np.zeros((terms, len(queries)))
        for number, held in enumerate(queries):
            self.table[held, number] = 1
        self.docs = [np.empty(0, np.int64) for _ in queries]
        self.scores = [np.empty(0, np.int64) for _ in queries]
        # The score to reach; a document with no more than this may still win by its smaller id.
        self.needed = np.ones(len(queries))

    def offer(self, query: int, docs: np.ndarray, scores: np.ndarray) -> None:
        docs, scores = np.append(self.docs[query], docs), np.append(self.scores[query], scores)
        first = np.lexsort((docs, -scores))[: self.k]
        self.docs[query], self.scores[query] = docs[first], scores[first]
        if len(first) == self.k:
            self.needed[query] = max(scores[first[-1]], 1)


class DocumentBatch:
    """Documents as sparse rows of weights, similar ones next to each other."""

    def __init__(self, doc_ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_terms: int) -> None:
        order = self.similar_first(sizes, terms, weights, n_terms)
        starts = np.cumsum(sizes) - sizes
        self.doc_ids, self.sizes = doc_ids[order], sizes[order]
        entries = spread(starts[order], self.sizes)
        self.terms, self.weights = terms[entries], weights[entries]
        # Sums of weights stay far below 2 ** 53, so they are exact as floating-point numbers too.
        self.bounds = self.weights.astype(np.float64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        by_term = np.argsort(self.terms, kind="stable")
        self.postings = np.repeat(np.arange(len(sizes)), self.sizes)[by_term]
        self.lists = np.searchsorted(self.terms[by_term], np.arange(n_terms + 1))
        self.heaviest = np.zeros(n_terms)
        np.maximum.at(self.heaviest, self.terms, self.bounds)

    @staticmethod
    def similar_first(sizes: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_terms: int) -> np.ndarray:
        """Documents by the nearest of some of them, in a few random dimensions."""
        towards = np.random.default_rng(3).standard_normal((n_terms, DIMENSIONS))
        points = np.add.reduceat(towards[terms] * weights[:, None], np.cumsum(sizes) - sizes)
        points /= np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-9)
        centres = points[:: max(1, len(points) // CLUSTERS)]
        return np.argsort((points @ centres.T).argmax(axis=1), kind="stable")

    def entries(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of the documents' weights, and where each document's begin among them."""
        sizes = self.sizes[docs]
        return spread(self.starts[docs], sizes), np.cumsum(sizes) - sizes

    def search(self, queries: Queries) -> None:
        """Offers every document that may be among a query's best to it."""
        table = queries.table
        left = self.heaviest @ table
        seen = np.zeros((table.shape[1], len(self.doc_ids)), bool)
        for term in np.argsort(-self.heaviest, kind="stable"):
            docs = self.postings[self.lists[term] : self.lists[term + 1]]
            if not len(docs):
                break
            asking = np.flatnonzero((table[term] > 0) & (left >= queries.needed))
            left -= table[term] * self.heaviest[term]
            if not len(asking):
                continue
            entries, begin = self.entries(docs)
            block = np.repeat(np.arange(len(docs)) // BLOCK_DOCS, self.sizes[docs])
            summaries = np.zeros(-(-len(docs) // BLOCK_DOCS) * len(table))
            np.maximum.at(summaries, block * len(table) + self.terms[entries], self.bounds[entries])
            bounds = summaries.reshape(-1, len(table)) @ table[:, asking]
            for query, bound in zip(asking, bounds.T):
                kept = np.repeat(bound >= queries.needed[query], BLOCK_DOCS)[: len(docs)]
                chosen = docs[kept & ~seen[query, docs]]
                if not len(chosen):
                    continue
                seen[query, chosen] = True
                places, begin = self.entries(chosen)
                scores = np.add.reduceat(self.weights[places] * table[self.terms[places], query].astype(np.int64), begin)
                good = scores >= queries.needed[query]
                queries.offer(query, self.doc_ids[chosen[good]], scores[good])


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of stretches with these starts and sizes, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def search_batches(batches: Iterator[pa.RecordBatch], queries: Queries, rarity: np.ndarray, documents: int, length: int) -> Iterator[pa.RecordBatch]:
    """The best documents of one task for every query."""

    def search(held: list[tuple]) -> None:
        doc_ids, n_terms, sizes, terms, counts = (np.concatenate(c) for c in zip(*held))
        # Whole numbers throughout, so that equal scores are equal everywhere.
        norm = np.repeat(50 + 50 * n_terms * documents // length, sizes)
        weights = rarity[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * norm))
        DocumentBatch(doc_ids, sizes, terms, weights, len(rarity)).search(queries)

    held, docs = [], 0
    for batch in batches:
        sizes = np.diff(batch["terms"].offsets.to_numpy())
        columns = [batch["doc_id"].to_numpy(), batch["n_terms"].to_numpy(), sizes, batch["terms"].flatten().to_numpy(), batch["counts"].flatten().to_numpy()]
        held.append(tuple(columns))
        docs += len(batch)
        if docs >= BATCH_DOCS:
            search(held)
            held, docs = [], 0
    if docs:
        search(held)
    sizes = [len(d) for d in queries.docs]
    columns = [np.repeat(np.arange(len(sizes), dtype=np.int32), sizes), np.concatenate(queries.docs), np.concatenate(queries.scores)]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query", "doc_id", "score"])


def search_block(documents: DataFrame, asked: list, k: int) -> DataFrame | None:
    """The best documents for up to ``QUERY_ROWS`` queries, given as rows of ``item_id`` and ``text``."""
    words = [sorted(set(terms_of((row["text"] or "").encode()))) for row in asked]
    numbers = {t: i for i, t in enumerate(sorted({t for w in words for t in w}))}
    vectors = saved(documents.mapInArrow(lambda b: term_vectors(b, numbers), VECTOR))
    count, length = vectors.where("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
    if not numbers or not count:
        return None
    holding = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    rarity = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(numbers))], np.int64)
    queries = [[numbers[t] for t in w] for w in words]
    found = vectors.where(F.size("terms") > 0).select("doc_id", "n_terms", "terms", "counts").mapInArrow(
        lambda b: search_batches(b, Queries(queries, len(numbers), k), rarity, count, length), FOUND
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    items = documents.sparkSession.createDataFrame([(i, row["item_id"]) for i, row in enumerate(asked)], "query int, item_id bigint")
    return ranked.join(F.broadcast(items), "query").select("item_id", "rank", "doc_id", "score")


def ranked_search(documents: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of each query's ``k`` best documents.

    ``documents`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``.  Only documents with
    a score above 0 are listed, equal scores by ascending ``doc_id``.  Documents without an id or a text
    take no part; repeated ones are ranked each.  Of repeated queries one is asked.

    The query set comes to the driver in blocks of ``QUERY_ROWS``, and each block is searched for in all
    documents.
    """
    texts = documents.where("doc_id is not null and text is not null").select("doc_id", F.encode("text", "UTF-8").alias("text"))
    asked, block, found = queries.select("item_id", "text").distinct().toLocalIterator(), [], []
    for row in asked:
        block.append(row)
        if len(block) == QUERY_ROWS:
            found.append(search_block(texts, block, k))
            block = []
    if block:
        found.append(search_block(texts, block, k))
    ranked = documents.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    for part in found:
        ranked = ranked if part is None else ranked.unionByName(part)
    return ranked
