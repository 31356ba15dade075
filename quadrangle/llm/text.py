"""Words, word hashes and per-document Python steps shared by the operators.

A word is a run of bytes other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return), which is
how ``bytes.split`` divides UTF-8 text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Output rows are handed to Spark in batches of about this many.
ROWS_PER_BATCH = 4096

#: Word hashes remembered by one Python worker.
REMEMBERED_WORDS = 500_000


class WordHashes(dict):
    """64-bit hash of a word, remembering the words met most recently."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = WordHashes()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One unsigned 64-bit hash for each word."""
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def map_rows(rows: DataFrame, columns: list, step: Callable[[Iterable[tuple]], Iterator[tuple]],
             schema: str, rows_per_batch: int = ROWS_PER_BATCH, slice_rows: int = 256) -> DataFrame:
    """Run ``step`` over each partition's rows, streamed as tuples of ``columns``.

    ``step`` yields output tuples in the order of ``schema``.  Only one input
    batch and one output batch are in memory, whatever the partition's size.
    Steps over large rows take smaller ``slice_rows`` and ``rows_per_batch``.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def stream():
            for batch in batches:
                # Short slices, so that long texts exist twice only a few at a time.
                for at in range(0, batch.num_rows, slice_rows):
                    part = batch.slice(at, slice_rows)
                    yield from zip(*(column.to_pylist() for column in part.columns), strict=True)

        found = []
        for row in step(stream()):
            found.append(row)
            if len(found) >= rows_per_batch:
                yield to_batch(found)
                found = []
        if found:
            yield to_batch(found)

    def to_batch(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(values, field.type) for values, field in zip(zip(*found, strict=True), arrow, strict=True)],
            schema=arrow)

    return rows.select(*columns).mapInArrow(run, schema)


def with_text(keep: list[str]) -> list[str]:
    """The columns to send to a step that reads ``text``: each text goes once, also if it is kept."""
    return keep if "text" in keep else [*keep, "text"]


def utf8(column: str = "text"):
    """The column's UTF-8 bytes; Python steps read them without decoding."""
    return F.col(column).cast("binary").alias(column)
