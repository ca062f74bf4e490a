"""Ranked lexical search: the best documents for each query, by range-maximum tables over posting lists."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from ..session import checkpoint_root
from ..sources.tables import table
from .words import ALPHANUMERIC, Words, lists, slices

#: Query terms that are sent to the executors at once (8 bytes each); more queries take more passes.
BLOCK_TERMS = 1_000_000
#: Documents of one index; bounds the memory of a task.
SHARD_DOCS = 8192
#: Intervals that each query opens per step.
WIDTH = 64


class PostingIndex:
    """Posting lists of up to ``SHARD_DOCS`` documents, with the place of the largest impact in any run of a list.

    Postings are sorted by term, then document. ``table[j][i]`` is the place of the largest
    impact among the ``2 ** j`` postings from ``i``, so two look-ups answer any range.
    """

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, n_docs: int):
        self.n_docs = n_docs
        key = term.astype(np.int64) * (n_docs + 1) + doc
        order = np.argsort(key, kind="stable")
        self.key, self.doc, self.impact = key[order], doc[order], impact[order]
        self.table = [np.arange(len(key), dtype=np.int32)]
        longest = int(np.bincount(term).max()) if len(term) else 0
        while (span := 1 << len(self.table)) <= longest:
            left, right = self.table[-1][:-(span >> 1)], self.table[-1][span >> 1:]
            self.table.append(np.where(self.impact[right] > self.impact[left], right, left))
        self.flat = np.concatenate(self.table)
        self.level = np.concatenate([[0], np.cumsum([len(t) for t in self.table])])

    def place(self, term: np.ndarray, doc: np.ndarray | int) -> np.ndarray:
        """The first posting of each term that lies at or after a document."""
        return np.searchsorted(self.key, term * (self.n_docs + 1) + doc)

    def largest(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Impact and document of the largest posting of each range; 0 and 0 if it is empty."""
        impact, doc = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
        some = np.flatnonzero(end > start)
        a, b = start[some], end[some]
        j = np.frexp((b - a).astype(np.float64))[1] - 1
        left, right = self.flat[self.level[j] + a], self.flat[self.level[j] + b - (1 << j)]
        best = np.where(self.impact[right] > self.impact[left], right, left)
        impact[some], doc[some] = self.impact[best], self.doc[best]
        return impact, doc


def _spread(first: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``which`` all its entries ``first[w]:first[w + 1]``, and where each one's begin."""
    counts = first[which + 1] - first[which]
    begin = np.cumsum(counts) - counts
    return np.arange(counts.sum()) - np.repeat(begin - first[which], counts), begin


def best_documents(index: PostingIndex, terms: np.ndarray, first: np.ndarray, k: int, floor: np.ndarray) -> tuple[np.ndarray, ...]:
    """The ``k`` highest-scoring documents of each query: arrays of query, document and score.

    Query ``q`` has ``terms[first[q]:first[q + 1]]``, at least one. Each query keeps intervals of
    documents with a bound: the sum of its terms' largest impacts there. The best interval is
    opened first: the document with the largest single impact is scored, and what lies before
    and after it become new intervals. A query ends when no bound can beat its ``k``-th
    document. Equal scores go to the lower document. Scores of 0 or under ``floor`` are left out.
    """
    n = len(first) - 1
    top = np.zeros((n, k), np.int64)          # scores, best first; 0 while there are fewer
    place = np.full((n, k), index.n_docs)     # and their documents

    def bounded(query: np.ndarray, low: np.ndarray, high: np.ndarray, start: np.ndarray, end: np.ndarray, begin: np.ndarray) -> np.ndarray:
        impact, doc = index.largest(start, end)
        bound = np.add.reduceat(impact, begin)
        most = np.maximum.reduceat(impact, begin)
        counts = np.diff(np.append(begin, len(impact)))
        split = np.maximum.reduceat(np.where(impact == np.repeat(most, counts), doc, -1), begin)
        return np.stack([query, bound, low, high, split])

    every = np.arange(n)
    entry, begin = _spread(first, every)
    heap = bounded(every, np.zeros(n, np.int64), np.full(n, index.n_docs),
                   index.place(terms[entry], 0), index.place(terms[entry], index.n_docs), begin)
    while True:
        query, bound, low = heap[0], heap[1], heap[2]
        last = top[query, -1]
        alive = (bound > 0) & (bound >= floor[query]) & ((bound > last) | ((bound == last) & (low < place[query, -1])))
        heap = heap[:, alive]
        if not heap.shape[1]:
            break
        heap = heap[:, np.lexsort((heap[2], -heap[1], heap[0]))]
        starts = np.flatnonzero(np.diff(heap[0], prepend=-1))
        nth = np.arange(heap.shape[1]) - np.repeat(starts, np.diff(np.append(starts, heap.shape[1])))
        opened, heap = heap[:, nth < WIDTH], heap[:, nth >= WIDTH]
        query, _, low, high, split = opened
        entry, begin = _spread(first, query)
        counts = first[query + 1] - first[query]
        term = terms[entry]
        start, end = index.place(term, np.repeat(low, counts)), index.place(term, np.repeat(high, counts))
        doc = np.repeat(split, counts)
        at = index.place(term, doc)
        has = (at < end) & (index.doc[np.minimum(at, len(index.doc) - 1)] == doc)
        score = np.add.reduceat(np.where(has, index.impact[np.minimum(at, len(index.doc) - 1)], 0), begin)
        heap = np.concatenate([heap, bounded(query, low, split, start, at, begin),
                               bounded(query, split + 1, high, at + has, end, begin)], axis=1)
        # merge the new scores into each query's best k
        touched = np.unique(query)
        rows = np.concatenate([np.stack([np.repeat(touched, k), place[touched].ravel(), top[touched].ravel()]),
                               np.stack([query, split, score])], axis=1)
        rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
        starts = np.searchsorted(rows[0], touched)
        keep = starts[:, None] + np.arange(k)
        place[touched], top[touched] = rows[1][keep], rows[2][keep]
    query, rank = np.nonzero((top > 0) & (top >= floor[:, None]))
    return query, place[query, rank], top[query, rank]


def _query_terms(queries: DataFrame) -> DataFrame:
    """Each query's distinct terms as 64-bit hashes; queries without any are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"), ALPHANUMERIC, lower=True)
            pairs = np.unique(np.stack([words.text.astype(np.uint64), words.hashes()]), axis=1)
            counts = np.bincount(pairs[0].astype(np.int64), minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), lists(counts, pa.array(pairs[1].view(np.int64)))], ["item_id", "terms"])

    return queries.mapInArrow(run, StructType([queries.schema["item_id"], StructField("terms", ArrayType(LongType()))])).filter(F.size("terms") > 0)


def _postings(docs: DataFrame, vocabulary) -> DataFrame:
    """Per document its number of terms, and which terms of the sorted ``vocabulary`` it has how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"), ALPHANUMERIC, lower=True)
            hashes = words.hashes()
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hit = known[at] == hashes
            pairs, times = np.unique(words.text[hit] * len(known) + at[hit], return_counts=True)
            counts = np.bincount(pairs // len(known), minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words.counts().astype(np.int64)),
                 lists(counts, pa.array((pairs % len(known)).astype(np.int32))), lists(counts, pa.array(times.astype(np.int32)))],
                ["doc_id", "n", "terms", "times"])

    return docs.mapInArrow(run, StructType([docs.schema["doc_id"], StructField("n", LongType()),
                                            StructField("terms", ArrayType(IntegerType())), StructField("times", ArrayType(IntegerType()))]))


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows in tables of about ``SHARD_DOCS`` rows, sorted by document."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= SHARD_DOCS:
            yield pa.Table.from_batches(held).sort_by("doc_id")
            held = []
    if held and sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held).sort_by("doc_id")


def _search_block(docs: DataFrame, items: list, k: int) -> DataFrame:
    spark = docs.sparkSession
    counts = np.array([len(r["terms"]) for r in items])
    hashes = np.array([t for r in items for t in r["terms"]], np.int64).view(np.uint64)
    vocabulary, terms = np.unique(hashes, return_inverse=True)
    first = np.concatenate([[0], np.cumsum(counts)])
    postings = _postings(docs, spark.sparkContext.broadcast(vocabulary)).checkpoint()
    n_docs, n_terms = postings.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary))
    for term, times in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = times
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding + 1))).astype(np.int64)
    sent = spark.sparkContext.broadcast((weights, terms.astype(np.int64), first))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, terms, first = sent.value
        floor = np.zeros(len(first) - 1, np.int64)
        for shard in _shards(batches):
            length = np.array(shard["n"])
            lengths = np.array(pc.list_value_length(shard["terms"]))
            doc = np.repeat(np.arange(len(length)), lengths)
            if not len(doc):
                continue
            term = np.array(pc.list_flatten(shard["terms"])).astype(np.int64)
            times = np.array(pc.list_flatten(shard["times"])).astype(np.int64)
            damping = 10 + 90 * length * n_docs // n_terms
            index = PostingIndex(term, doc, weights[term] * (1_000_000_000 * times // (1000 * times + 8 * damping[doc])), len(length))
            query, place, score = best_documents(index, terms, first, k, floor)
            full = np.flatnonzero(np.bincount(query, minlength=len(floor)) == k)
            last = np.searchsorted(query, full, side="right") - 1
            floor[full] = np.maximum(floor[full], score[last])
            yield pa.RecordBatch.from_arrays([pa.array(query.astype(np.int32)), shard["doc_id"].take(pa.array(place)).combine_chunks(),
                                              pa.array(score)], ["query", "doc_id", "score"])

    return postings.mapInArrow(run, StructType([StructField("query", IntegerType()), postings.schema["doc_id"], StructField("score", LongType())]))


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` best documents for each query: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Terms are runs of letters, digits and non-ASCII characters, A-Z lower-cased. A term weighs
    more the fewer documents hold it, and counts less in long documents; a score sums over the
    query's distinct terms. Each task indexes its own documents and sends on its best ``k`` for
    each query, so no posting list is ever gathered. The queries travel to the documents, in
    blocks of about ``BLOCK_TERMS`` terms.

    Equal scores rank by ascending ``doc_id``. Documents with score 0 are left out, so a query
    without terms (null or empty text) or without matches returns no row. Null texts have no
    terms. Rows that repeat an id are documents, or queries, of their own.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    items = _query_terms(queries.select(F.col(item_col).alias("item_id"), F.col(item_text_col).cast("string").alias("text")))
    items = items.withColumn("query_key", F.monotonically_increasing_id()).checkpoint()
    total = items.agg(F.sum(F.size("terms"))).first()[0] or 0
    blocks = -(-total // BLOCK_TERMS)
    best = None
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("query_key"), F.lit(blocks)) == block).collect()
        if not rows:
            continue
        ids = spark.createDataFrame([(i, r["query_key"]) for i, r in enumerate(rows)], "query int, query_key long")
        found = _search_block(docs, rows, k).join(F.broadcast(ids), "query").drop("query")
        best = found if best is None else best.unionByName(found)
    if best is None:
        best = docs.limit(0).select(F.lit(0).cast("long").alias("query_key"), "doc_id", F.lit(0).cast("long").alias("score"))
    order = Window.partitionBy("query_key").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.join(items.select("query_key", "item_id"), "query_key").select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"), k=10)
