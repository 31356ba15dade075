"""Removing passages that repeat an earlier document, by relative Lempel-Ziv factoring.

Every document is factored against all documents with smaller ids.  The
factors are phrases: stretches of text around an anchor, the ten words with
the smallest hash within every 50-word window.  Since the anchor depends on
the window's words alone, equal windows lie in phrases with equal anchors, and
the reference text can be indexed in blocks by anchor: a document needs to see
only the blocks that could hold a factor of it.

A phrase that occurs earlier is copied whole, and neighbouring copies join to
long factors.  Where a copied passage begins or ends, its phrases differ from
the earlier ones; at these boundaries the 50-word windows themselves are
compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrangle.llm.text import map_rows, utf8, word_hashes

WINDOW = 50
ANCHOR = 10

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
SPAN = "struct<first: int, last: int>"


class Sums:
    """Hashes of any stretches of a document's words, from running sums."""

    def __init__(self, words: np.ndarray):
        ahead, back = (np.full(len(words) + 1, factor, np.uint64) for factor in (_BASE, _INVERSE))
        ahead[0] = back[0] = 1
        self.back = np.cumprod(back)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * np.cumprod(ahead)[:-1])))

    def hashes(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hash of words ``first`` to before ``last``, for each pair."""
        found = (self.sums[last] - self.sums[first]) * self.back[first]
        found ^= found >> np.uint64(32)
        found *= np.uint64(0xD6E8FEB86659FD93)
        return found ^ (found >> np.uint64(32))


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    least, done = values, 1
    while done < width:
        step = min(done, width - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    return least


def phrases(words: np.ndarray) -> tuple[np.ndarray, ...]:
    """``anchor``, ``phrase`` hash, ``first`` and ``last`` window of a document's phrases.

    A phrase is the text of neighbouring windows with the same anchor.
    """
    windows = len(words) - WINDOW + 1
    if windows < 1:
        return (np.zeros(0, np.int64),) * 4
    sums = Sums(words)
    starts = np.arange(len(words) - ANCHOR + 1)
    anchors = sliding_least(sums.hashes(starts, starts + ANCHOR), WINDOW - ANCHOR + 1)
    first = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
    last = np.concatenate((first[1:], [windows])) - 1
    return anchors[first].view(np.int64), sums.hashes(first, last + WINDOW).view(np.int64), first, last


def find_phrases(documents: DataFrame) -> DataFrame:
    def find(rows: Iterable[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            for row in zip(*(x.tolist() for x in phrases(word_hashes((text or b"").split())))):
                yield doc_id, *row

    return map_rows(documents, ["doc_id", utf8()], find,
                    "doc_id long, anchor long, phrase long, first int, last int")


def boundary_windows(documents: DataFrame, boundaries: DataFrame) -> DataFrame:
    """``doc_id``, ``window`` hash and ``at`` for every window in the boundary phrases."""
    def hash_windows(rows: Iterable[tuple]) -> Iterator[tuple]:
        for doc_id, text, spans in rows:
            if spans:
                sums = Sums(word_hashes(text.split()))
                at = np.concatenate([np.arange(x["first"], x["last"] + 1) for x in spans])
                for row in zip(sums.hashes(at, at + WINDOW).view(np.int64).tolist(), at.tolist()):
                    yield doc_id, *row

    return map_rows(with_spans(documents, boundaries), ["doc_id", "text", "spans"], hash_windows,
                    "doc_id long, window long, at int")


def with_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Texts with the list of (first, last) windows that ``spans`` has for them, or null."""
    listed = spans.groupBy(F.col("doc_id").alias("of")).agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    return documents.select("doc_id", utf8()).join(listed, F.col("doc_id") == F.col("of"), "left")


def repeated_windows(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``first`` and ``last`` of window stretches that also start in an earlier document.

    Windows may be listed more than once.
    """
    found = find_phrases(documents).checkpoint()
    index = (found.groupBy("anchor", "phrase").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")))
    copies = (found.join(index.where("n > 1"), ["anchor", "phrase"]).where(F.col("doc_id") > F.col("first_id"))
              .select("doc_id", "first", "last"))

    # Only a phrase's first document can still hold a window that another phrase has earlier.
    varied = (index.groupBy("anchor").agg(F.count("*").alias("n"), F.min("first_id").alias("low"),
                                          F.max("first_id").alias("high")).where("n > 1 AND low < high"))
    edges = (found.join(index.drop("n").join(varied.select("anchor"), "anchor"), ["anchor", "phrase"])
             .where(F.col("doc_id") == F.col("first_id")).select("doc_id", "first", "last"))
    # Dealt out once for both uses below; the texts, too, are moved once for this and for cleaning.
    windows = boundary_windows(documents, edges).repartition("window")
    earliest = (windows.groupBy("window").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
                .where("first_id < last_id"))
    single = (windows.join(earliest, "window").where(F.col("doc_id") > F.col("first_id"))
              .select("doc_id", F.col("at").alias("first"), F.col("at").alias("last")))
    return copies.union(single)


def remove_repeated(documents: DataFrame, digest: bool = False) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the kept text of every document.

    A word goes if a window of 50 words around it also starts in a document
    with a smaller id, judged on the texts as they came in.  Kept words are
    joined by single spaces in ``kept``; with ``digest`` the SHA-256 of that
    text is returned as ``kept_sha256`` in its place.  Null texts have no
    words.  ``doc_id`` must not be null; rows that repeat an id are one
    document in the comparison, and each of them is cleaned.
    """
    def clean(rows: Iterable[tuple]) -> Iterator[tuple]:
        for doc_id, text, spans in rows:
            words = (text or b"").split()
            size = len(words)
            if spans:
                change = np.zeros(size + 1, np.int32)
                np.add.at(change, [x["first"] for x in spans], 1)
                np.add.at(change, [x["last"] + WINDOW for x in spans], -1)
                words = [words[at] for at in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            kept = b" ".join(words)
            yield doc_id, size, size - len(words), hashlib.sha256(kept).hexdigest() if digest else kept.decode()

    return map_rows(with_spans(documents, repeated_windows(documents)), ["doc_id", "text", "spans"], clean,
                    f"doc_id long, n_words long, n_removed long, {'kept_sha256' if digest else 'kept'} string")
