"""Token ids of a corpus in compressed Parquet shards, each holding a wavelet matrix.

Documents are encoded in a given order and cut into shards of about a million
ids.  A shard is one row: its documents, where each ends, and the bit planes
of its ids, from which single ids, counts and occurrences can be read without
decoding the rest.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
import string
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quadrangle.llm.text import map_rows, utf8
from quadrangle.llm.wavelet import WaveletMatrix

#: A shard is closed after the document with which it reaches this many ids.
SHARD_TOKENS = 1 << 20

#: Words whose ids one Python worker remembers.
REMEMBERED_WORDS = 1_200_000

#: Texts are encoded in groups of about this many bytes.
GROUP_BYTES = 2 << 20

SHARD_SCHEMA = ("part int, shard int, n_tokens long, doc_ids array<long>, ends array<long>, "
                "planes array<binary>, ones array<binary>")


class WordEncoder:
    """Encodes texts word by word and remembers the words' ids.

    Only for tokenizers that drop white space and never join two words, such
    as those with an end-of-word suffix; ids then are those of the whole text.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size()
        self.bits = (size - 1).bit_length()
        self.kind = np.dtype(np.uint16 if self.bits <= 16 else np.uint32)
        suffix = self.tokenizer.model.end_of_word_suffix
        if not suffix:
            raise ValueError(f"{path} has no end-of-word suffix")
        self.ends_word = np.zeros(size, bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self.marked = self.marks_after_words()
        self.known: dict[bytes, bytes] = {}

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, self.kind)
                for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def marks_after_words(self) -> str | None:
        """Pattern of a word's last letter and the marks after it, if those are tokens apart, as if after a space."""
        added = "".join(token.content for token in self.tokenizer.get_added_tokens_decoder().values())
        marks = "".join(mark for mark in string.punctuation if mark not in added)
        if not marks or not all(np.array_equal(*self.ids([f"a{end}", f"a {end}"])) for end in (*marks, marks)):
            return None
        # Some other letters, such as \u0130, are normalized to a letter and an accent, which joins the marks.
        return rf"([\p{{Ll}}A-Z])([{re.escape(marks)}]+)(\s|$)"

    def learn(self, words: list[bytes]) -> list[bytes]:
        """Ids of each of the different ``words``; new ones are remembered."""
        found = list(map(self.known.get, words))
        new = self.encode_words([word for word, ids in zip(words, found) if ids is None])
        if len(self.known) < REMEMBERED_WORDS:
            self.known.update(new)
        return [new[word] if ids is None else ids for word, ids in zip(words, found)]

    def encode_words(self, new: list[bytes]) -> dict[bytes, bytes]:
        texts = [word.decode() for word in new]
        # Runs of letters end with one end-of-word id each, so many are encoded in one call.
        plain = [at for at, text in enumerate(texts) if text.isalpha()]
        found: dict[bytes, bytes] = {}
        for some in itertools.batched(plain, 256):
            ids, = self.ids([" ".join(texts[at] for at in some)])
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(some):
                data, width = ids.tobytes(), self.kind.itemsize
                for at, first, last in zip(some, [0, *ends.tolist()], ends.tolist()):
                    found[new[at]] = data[first * width:last * width]
        rest = [at for at, word in enumerate(new) if word not in found]
        for at, ids in zip(rest, self.ids([texts[at] for at in rest])):
            found[new[at]] = ids.tobytes()
        return found

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """Ids of each text, as bytes."""
        strings = pa.array(texts, pa.large_binary()).cast(pa.large_string())
        if self.marked:
            strings = pc.replace_substring_regex(strings, self.marked, r"\1 \2\3")
        split = pc.ascii_split_whitespace(strings)
        words = split.flatten().dictionary_encode()
        found = self.learn(words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist())

        # The ids of word after word, gathered from those of the different words.
        ids, width = np.frombuffer(b"".join(found), self.kind), self.kind.itemsize
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // width
        at = words.indices.to_numpy()
        ends = np.cumsum(sizes[at])
        data = ids[np.arange(ends[-1]) + np.repeat(np.cumsum(sizes)[at] - ends, sizes[at])].tobytes()
        # Every text has a word, if only an empty one.
        ends = (ends[split.offsets.to_numpy()[1:] - 1] * width).tolist()
        for first, last in zip([0, *ends], ends):
            yield data[first:last]


@functools.cache
def load(path: str) -> WordEncoder:
    """One encoder per Python worker, without threads of its own, as Spark runs a task for each core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)


def group_texts(rows: Iterable[tuple]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Ids and texts of documents in groups of about ``GROUP_BYTES``, counting 8 for each id."""
    doc_ids, texts, size = [], [], 0
    for doc_id, text in rows:
        doc_ids.append(doc_id)
        texts.append(text or b"")
        size += len(texts[-1]) + 8
        if size >= GROUP_BYTES:
            yield doc_ids, texts
            doc_ids, texts, size = [], [], 0
    if texts:
        yield doc_ids, texts


def write_shards(documents: DataFrame, order: list[Column], tokenizer_path: str, end_id: int,
                 path: str, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode all texts in ``order``, append ``end_id`` to each, and write the shards to ``path``.

    Null texts count as empty and leave the end id alone.  Rows that repeat a
    doc_id are documents of their own.  A document is never cut, so a long
    one makes a large shard.
    """
    def encode(rows: Iterable[tuple]) -> Iterator[tuple]:
        encoder = load(tokenizer_path)
        end = encoder.kind.type(end_id).tobytes()
        part, shard = TaskContext.get().partitionId(), 0
        doc_ids, ends, size, data = [], [], 0, []

        def close() -> tuple:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(data), encoder.kind), encoder.bits)
            return part, shard, size, doc_ids, ends, matrix.planes, matrix.ones

        for some, texts in group_texts(rows):
            for doc_id, ids in zip(some, encoder.encode(texts)):
                data += ids, end
                size += len(ids) // encoder.kind.itemsize + 1
                doc_ids.append(doc_id)
                ends.append(size)
                if size >= shard_tokens:
                    yield close()
                    shard += 1
                    doc_ids, ends, size, data = [], [], 0, []
        if doc_ids:
            yield close()

    ordered = documents.select("doc_id", utf8(), F.struct(*order).alias("order"))
    ordered = ordered.repartitionByRange("order").sortWithinPartitions("order")
    (map_rows(ordered, ["doc_id", "text"], encode, SHARD_SCHEMA, rows_per_batch=4)
     .write.option("compression", "zstd").parquet(path))


def matrix(row) -> WaveletMatrix:
    """The wavelet matrix of a shard's row."""
    return WaveletMatrix(row["n_tokens"], [bytes(x) for x in row["planes"]], [bytes(x) for x in row["ones"]])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every stored document.

    ``start`` counts the ids of all documents before it.  The checksum covers
    the document's ids as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)

    # Sums by part first: the ordered pass over all parts sees one row of each.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    parts = (shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
             .select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("part_start")))
    starts = (shards.select("part", "shard", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)).alias("at"))
              .join(parts, "part").select("part", "shard", (F.col("part_start") + F.col("at")).alias("shard_start")))

    def decode(rows: Iterable[tuple]) -> Iterator[tuple]:
        for part, shard, size, doc_ids, ends, planes, ones in rows:
            ids = WaveletMatrix(size, planes, ones).tokens()
            for doc_id, first, last in zip(doc_ids, [0, *ends], ends):
                yield part, shard, doc_id, first, last - first, zlib.crc32(ids[first:last].astype("<u4"))

    columns = ["part", "shard", "n_tokens", "doc_ids", "ends", "planes", "ones"]
    decoded = map_rows(shards, columns, decode,
                       "part int, shard int, doc_id long, at long, n_tokens long, ids_crc32 long", slice_rows=1)
    return (decoded.join(starts, ["part", "shard"])
            .select("doc_id", (F.col("shard_start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"))


def count_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """How often an id occurs in each shard, from the planes alone."""
    def count(rows: Iterable[tuple]) -> Iterator[tuple]:
        for part, shard, size, planes, ones in rows:
            yield part, shard, WaveletMatrix(size, planes, ones).count(token)

    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    return map_rows(shards, ["part", "shard", "n_tokens", "planes", "ones"], count,
                    "part int, shard int, n_found long", slice_rows=1)
