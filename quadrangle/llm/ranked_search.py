"""The best documents for each item of a query set, by exact maximum inner product search.

A document is a vector with one impact per query term, and its score for an
item is the sum over the item's terms.  Documents are ordered by the length of
their vectors and searched in buckets of similar length.  By the
Cauchy-Schwarz inequality no score exceeds the product of both lengths, so a
bucket of short vectors is passed over once better documents are known.
Inside a bucket, an item's rarest terms are looked at first: what a document
holds of them bounds its score closely.  Only documents whose bound reaches
the lowest score still wanted are scored, in whole numbers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadrangle.llm.decontaminate import benchmark_parts, folded_words
from quadrangle.llm.text import map_rows, utf8
from quadrangle.session import scratch_path

#: Documents returned for each item.
BEST = 10

#: Query text searched for in one pass over the documents; a larger query set takes more passes.
BYTES_PER_PASS = 1_000_000

#: Impacts (terms times documents) that one bucket lays out in memory.
BUCKET_CELLS = 4_000_000

#: Terms of an item, the rarest ones, that bound a document's score before it is computed.
FOCUS_TERMS = 8

#: About so many of the longest vectors are searched first, to learn which scores are worth looking for.
FIRST_BUCKET = 4096

#: Bounds are computed in doubles and raised by this share, so that rounding never loses a document.
ROUNDING = 1e-9


class Items:
    """A part of the query set: its terms, and each item's terms as numbers."""

    def __init__(self, part: Iterable[tuple]):
        self.terms: dict[bytes, int] = {}
        self.items = []
        for item, text in part:
            own = {self.terms.setdefault(word, len(self.terms)) for word in folded_words(text)}
            if own:
                self.items.append((item, np.array(sorted(own))))

    def weigh(self, n_documents: int, holders: dict[int, int]) -> None:
        """Set every term's weight, from the number of documents that hold it, and order terms by it."""
        self.weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holders.get(term, 0) + 1)))
                                 for term in range(len(self.terms))], np.int64)
        self.items = [(item, own[np.argsort(-self.weights[own], kind="stable")]) for item, own in self.items]


def count_terms(documents: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """``doc_id``, number of terms ``n`` and the counts of the query terms in it, unless it has no term."""
    shared = documents.sparkSession.sparkContext.broadcast(terms)

    def count(rows: Iterable[tuple]) -> Iterator[tuple]:
        wanted = shared.value
        for doc_id, text in rows:
            words = folded_words(text)
            if words:
                found = Counter(filter(wanted.__contains__, words))
                yield doc_id, len(words), [wanted[word] for word in found], list(found.values())

    return map_rows(documents, ["doc_id", utf8()], count, "doc_id long, n long, terms array<int>, counts array<int>")


def weigh_documents(counted: DataFrame, items: Items, n_documents: int, n_terms: int) -> DataFrame:
    """``doc_id``, the ``impacts`` of its ``terms`` and the vector's ``length``."""
    shared = counted.sparkSession.sparkContext.broadcast(items.weights)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, sizes, terms, counts = batch.columns
            of = np.repeat(np.arange(batch.num_rows), terms.value_lengths().to_numpy())
            # A document's size against the mean; Python's integers don't overflow.
            spread = np.array([10 + 90 * n * n_documents // n_terms for n in sizes.to_pylist()], np.int64)
            tf = counts.flatten().to_numpy().astype(np.int64)
            impacts = (1_000_000_000 * tf) // (1000 * tf + 8 * spread[of]) * shared.value[terms.flatten().to_numpy()]
            length = np.sqrt(np.bincount(of, impacts.astype(float) ** 2, batch.num_rows))
            offsets = np.concatenate(([0], np.cumsum(terms.value_lengths().to_numpy()))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array(length), pa.ListArray.from_arrays(offsets, terms.flatten()),
                 pa.ListArray.from_arrays(offsets, pa.array(impacts))], ["doc_id", "length", "terms", "impacts"])

    return counted.where(F.size("terms") > 0).mapInArrow(
        weigh, "doc_id long, length double, terms array<int>, impacts array<long>")


class Search:
    """The best documents so far for each item of one part."""

    def __init__(self, items: Items, least: list[int], best: int):
        self.items, self.best = items, best
        self.least = np.array(least, float)
        self.reach = np.sqrt([len(own) for _, own in items.items])
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items.items]

    def add(self, doc_ids: np.ndarray, lengths: np.ndarray, impacts: np.ndarray) -> None:
        """Search one bucket; ``impacts`` has a row for each term and a column for each document."""
        highest = lengths.max() * self.reach * (1 + ROUNDING)
        for at in np.flatnonzero(highest >= self.least):
            own = self.items.items[at][1]
            focus = impacts[own[:FOCUS_TERMS]].astype(float)
            rest = np.maximum(lengths ** 2 * (1 + ROUNDING) - (focus ** 2).sum(0), 0)
            bound = focus.sum(0) + np.sqrt(rest * max(len(own) - FOCUS_TERMS, 0))
            chosen = np.flatnonzero(bound * (1 + ROUNDING) >= self.least[at])
            if len(chosen):
                self.keep(at, impacts[np.ix_(own, chosen)].sum(0), doc_ids[chosen])

    def keep(self, at: int, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        good = scores >= self.least[at]
        scores = np.concatenate((self.found[at][0], scores[good]))
        doc_ids = np.concatenate((self.found[at][1], doc_ids[good]))
        order = np.lexsort((doc_ids, -scores))[:self.best]
        self.found[at] = scores[order], doc_ids[order]
        if len(order) == self.best:
            self.least[at] = self.found[at][0][-1]


def search_vectors(vectors: DataFrame, items: Items, least: list[int], best: int) -> DataFrame:
    """``at`` (the item's number), ``doc_id`` and ``score`` of the best documents of each partition."""
    shared = vectors.sparkSession.sparkContext.broadcast((items, least))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, lowest = shared.value
        search, size = Search(part, lowest, best), max(1, BUCKET_CELLS // len(part.terms))
        for batch in batches:
            for first in range(0, batch.num_rows, size):
                doc_ids, lengths, terms, values = batch.slice(first, size).columns
                impacts = np.zeros((len(part.terms), len(doc_ids)), np.int64)
                of = np.repeat(np.arange(len(doc_ids)), terms.value_lengths().to_numpy())
                impacts[terms.flatten().to_numpy(), of] = values.flatten().to_numpy()
                search.add(doc_ids.to_numpy(), lengths.to_numpy(), impacts)
        for at, (scores, doc_ids) in enumerate(search.found):
            if len(scores):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(scores), at)), pa.array(doc_ids), pa.array(scores)], ["at", "doc_id", "score"])

    return vectors.select("doc_id", "length", "terms", "impacts").mapInArrow(run, "at long, doc_id long, score long")


def ranked(found: DataFrame, item: str, best: int) -> DataFrame:
    """The ``best`` rows of each item with their ``rank``."""
    order = Window.partitionBy(item).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def search_part(documents: DataFrame, part: list[tuple], best: int, item_type: str) -> DataFrame | None:
    spark = documents.sparkSession
    items = Items(part)
    if not items.items:
        return None
    folder = scratch_path(spark, "ranked_search")
    count_terms(documents, items.terms).write.parquet(f"{folder}/counts")
    counted = spark.read.parquet(f"{folder}/counts")
    n_documents, n_terms = counted.agg(F.count("*"), F.sum("n")).first()
    if not n_documents:
        return None
    items.weigh(n_documents, dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()))

    # In order of length, so that files and row groups are the buckets; equal lengths may be split.
    (weigh_documents(counted, items, n_documents, n_terms).orderBy(F.desc("length"), "doc_id")
     .write.parquet(f"{folder}/vectors"))
    vectors = spark.read.parquet(f"{folder}/vectors")
    wanted = [1] * len(items.items)
    # About so many rows, or more of equal length; they stay spread over tasks.
    length = vectors.agg(F.percentile_approx("length", F.lit(max(0.0, 1 - FIRST_BUCKET / n_documents)))).first()[0]
    first = search_vectors(vectors.where(F.col("length") >= length), items, wanted, best)
    for at, lowest in ranked(first, "at", best).where(F.col("rank") == best).select("at", "score").collect():
        wanted[at] = lowest
    shortest = min(least / math.sqrt(len(own)) for least, (_, own) in zip(wanted, items.items))
    found = search_vectors(vectors.where(F.col("length") >= shortest * (1 - ROUNDING)), items, wanted, best)
    names = spark.createDataFrame([(at, item) for at, (item, _) in enumerate(items.items)],
                                  f"at long, item_id {item_type}")
    return found.join(names, "at").select("item_id", "doc_id", "score")


def best_documents(documents: DataFrame, queries: DataFrame, best: int = BEST,
                   bytes_per_pass: int = BYTES_PER_PASS) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``best`` documents for each item of ``queries``.

    Terms are runs of ASCII letters, digits and all other characters outside
    ASCII; only A-Z are lower-cased.  A document's score adds up, for each
    distinct term of the item, the term's weight (the rarer, the higher) times
    its impact (more with each repeat, less in long documents).  Only scores
    above 0 count; equal ones are ranked by doc_id, which must not be null.

    Null and empty texts have no terms: such documents are never found nor
    counted, and such items have no rows.  Rows of ``queries`` that repeat an
    item_id are one item with the terms of all; documents that repeat a doc_id
    are ranked each on their own.
    """
    item_type = queries.schema["item_id"].dataType.simpleString()
    merged = queries.groupBy("item_id").agg(F.array_join(F.collect_list("text"), " ").alias("text"))
    found = documents.sparkSession.createDataFrame([], f"item_id {item_type}, doc_id long, score long")
    for part in benchmark_parts(merged, bytes_per_pass):
        more = search_part(documents, part, best, item_type)
        found = found if more is None else found.unionByName(more)
    return ranked(found, "item_id", best).select("item_id", "rank", "doc_id", "score")
