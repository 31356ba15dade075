"""Dropping lines that stand in many documents, such as menus, notices and page footers.

A line is known by its key: the line without white space at its ends and with
A-Z in lower case.  Only digests of the keys are moved and counted; each text
is put together again from the lines that stay, in their order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrangle.llm.text import map_rows, utf8
from quadrangle.session import scratch_path

#: A line that stands in so many documents is dropped from all of them.
DOCUMENTS = 10


def line_digests(text: bytes | None) -> Iterator[tuple[bytes, bytes | None]]:
    """Every line with its key's 128-bit digest, which lines without a key don't have."""
    for line in (text or b"").split(b"\n"):
        key = line.strip().lower()
        yield line, xxhash.xxh3_128_digest(key) if key else None


def distinct_lines(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``digest`` of each document's distinct lines."""
    def explode(rows: Iterable[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            for digest in {digest for _, digest in line_digests(text)} - {None}:
                yield doc_id, digest

    return map_rows(documents, ["doc_id", utf8()], explode, "doc_id long, digest binary")


def drop_common_lines(documents: DataFrame, least: int = DOCUMENTS, digest: bool = False) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_dropped`` and the kept text of every document.

    A line goes, wherever it stands, if lines with its key stand in at least
    ``least`` documents; repeats inside one document count once.  The other
    lines are joined by line feeds in ``kept``; with ``digest`` the SHA-256 of
    that text is returned as ``kept_sha256`` in its place.  Lines of white
    space alone always stay.  A null or empty text is one empty line.  Rows
    that repeat a doc_id, null included, are documents of their own.  Other
    columns of ``documents`` are not read.
    """
    spark = documents.sparkSession
    lines = distinct_lines(documents)
    # Stored, so that its size is known: small enough, it is sent to the lines instead of dealing them out.
    path = scratch_path(spark, "common_lines")
    lines.groupBy("digest").agg(F.count("*").alias("n")).where(F.col("n") >= least).write.parquet(path)
    common = (lines.join(spark.read.parquet(path), "digest")
              .groupBy(F.col("doc_id").alias("of")).agg(F.collect_set("digest").alias("common")))

    def clean(rows: Iterable[tuple]) -> Iterator[tuple]:
        for doc_id, text, gone in rows:
            gone = set(gone or ())
            found = list(line_digests(text))
            stay = [line for line, key in found if key not in gone]
            kept = b"\n".join(stay)
            yield (doc_id, len(found), len(found) - len(stay),
                   hashlib.sha256(kept).hexdigest() if digest else kept.decode())

    rows = documents.select("doc_id", utf8()).join(common, F.col("doc_id").eqNullSafe(F.col("of")), "left")
    return map_rows(rows, ["doc_id", "text", "common"], clean,
                    f"doc_id long, n_lines long, n_dropped long, {'kept_sha256' if digest else 'kept'} string")
