"""Aligning the tokens that two tokenizers make of the same text.

Both token lists cover the same bytes, so tokens are laid side by side by byte
offset.  A token is linked to every token of the other side that shares a byte
with it, and where tokens of both sides end together a group ends: the
smallest stretches that both sides can translate into each other.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import json
import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quadrangle.session import scratch_path

#: Texts are aligned together up to about this many bytes; a longer text is aligned alone.
BYTES_PER_STEP = 1 << 20

#: Pairs of ids, the most frequent ones, whose counts are sent to all executors at once.
SENT_PAIRS = 1_000_000

#: Words whose ids one Python worker remembers.
REMEMBERED_WORDS = 500_000

#: What stands for a space in the pieces of a ``.model`` file.
SPACE = "\u2581"

#: A space next to more white space, and the cuts between words of texts that have such.
WIDE_SPACE = re.compile(r"^\s| \s|\s | $")
WORD_START = re.compile(r"(?<=\S) (?=\S)")

ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "links array<struct<a: int, b: int, n: int>>")


def byte_level() -> dict[str, int]:
    """The characters that byte-level vocabularies write for bytes.

    Printable ones stand for themselves; all others, in order, for the characters from U+0100 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + at): byte for at, byte in enumerate(others)}


def byte_level_tokenizer(path: str) -> tuple[Callable[[list[str]], list[list[int]]], list[bytes]]:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already fill the cores
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their strings in a text are plain text
    setup = json.loads(tokenizer.to_str())
    if setup["normalizer"] or setup["pre_tokenizer"] != {**setup["pre_tokenizer"], "type": "ByteLevel",
                                                         "add_prefix_space": False, "use_regex": True}:
        raise ValueError(f"{path} does not split texts before words")
    letters = byte_level()
    pieces = [bytes(letters[letter] for letter in tokenizer.id_to_token(i))
              for i in range(tokenizer.get_vocab_size())]
    return lambda words: [x.ids for x in tokenizer.encode_batch_fast(
        [" " + word for word in words], add_special_tokens=False)], pieces


def piece_tokenizer(path: str) -> tuple[Callable[[list[str]], list[list[int]]], list[bytes]]:
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any(SPACE in name.lstrip(SPACE) for name in names):
        raise ValueError(f"{path} has pieces that reach over a space")
    pieces = [bytes([int(name[3:-1], 16)]) if model.is_byte(i) else name.replace(SPACE, " ").encode()
              for i, name in enumerate(names)]
    # The model adds the leading space itself.
    return lambda words: model.encode(words, num_threads=1), pieces


class WordIds(dict):
    """Ids of the words met first, and of the latest texts' words."""

    def __init__(self):
        super().__init__()
        self.latest: dict[str, bytes | None] = {}

    def __missing__(self, word: str) -> bytes | None:
        return self.latest[word]


class Side:
    """One tokenizer, the bytes that each of its ids stands for, and the ids of words met so far."""

    def __init__(self, path: str):
        self.encode, self.pieces = (piece_tokenizer if path.endswith(".model") else byte_level_tokenizer)(path)
        self.sizes = np.fromiter(map(len, self.pieces), np.int64, len(self.pieces))
        self.known = WordIds()

    def learn(self, words: set[str]) -> None:
        """Find the ids of ``words``, or nothing for one that its ids don't spell."""
        new = [word for word in words if word not in self.known]
        self.known.latest = {}
        for word, ids in zip(new, self.encode(new)):
            spelled = b"".join(map(self.pieces.__getitem__, ids)) == b" " + word.encode()
            self.known.latest[word] = array("i", ids).tobytes() if spelled else None
        if len(self.known) < REMEMBERED_WORDS:
            self.known.update(self.known.latest)


@functools.cache
def load(path: str) -> Side:
    """One tokenizer per Python worker."""
    return Side(path)


def split_words(text: str) -> list[str]:
    """The text cut at every single space between two words.

    Neither kind of tokenizer has tokens that reach over a word's leading
    space, so words are encoded one by one.
    """
    return WORD_START.split(text) if WIDE_SPACE.search(text) else text.split(" ")


def place(side: Side, ids: list[bytes]) -> pd.DataFrame:
    """``doc``, ``id``, ``start``, ``end`` and row number of all tokens; offsets run on from text to text."""
    flat = np.frombuffer(b"".join(ids), np.int32).astype(np.int64)
    ends = np.cumsum(side.sizes[flat])
    return pd.DataFrame({"doc": np.repeat(np.arange(len(ids)), [len(own) // 4 for own in ids]), "id": flat,
                         "start": ends - side.sizes[flat], "end": ends, "at": np.arange(len(flat))})


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers in ``a`` and ``b`` of all tokens that share a byte.

    Of two such tokens, one starts inside the other or with it.
    """
    of_a = pd.merge_asof(a[["doc", "start", "at"]], b[["doc", "start", "at"]], on="start", by="doc",
                         suffixes=("_a", "_b"))
    of_b = pd.merge_asof(b[["doc", "start", "at"]], a[["doc", "start", "at"]], on="start", by="doc",
                         suffixes=("_b", "_a"))
    # Tokens that start together were found from the first side already.
    of_b = of_b[a["start"].to_numpy()[of_b["at_a"]] < of_b["start"].to_numpy()]
    return (np.concatenate((of_a["at_a"], of_b["at_a"])), np.concatenate((of_a["at_b"], of_b["at_b"])))


class Aligner:
    def __init__(self, path_a: str, path_b: str):
        self.a, self.b = load(path_a), load(path_b)
        # How an id is written in a group, with what follows it.
        self.written = [f"{i}{mark}".encode() for side, marks in ((self.a, ",|"), (self.b, ",;"))
                        for mark in marks for i in range(len(side.pieces))]

    def encode(self, texts: list[str | None]) -> tuple[list[bytes], list[bytes]]:
        """Both sides' ids; none for texts that a side's tokens don't spell."""
        split = [split_words(text) if text else [] for text in texts]
        words = set().union(*split)
        found = []
        for side in (self.a, self.b):
            side.learn(words)
            found.append([list(map(side.known.__getitem__, own)) for own in split])
        for parts in zip(*found):
            if any(None in own for own in parts):
                for own in parts:
                    own.clear()
        return tuple([b"".join(own) for own in ids] for ids in found)

    def write_groups(self, a: pd.DataFrame, b: pd.DataFrame, cuts: np.ndarray) -> list[bytes]:
        """All tokens as written, group by group, the first side's before the second's."""
        out = np.zeros(len(a) + len(b), np.int64)
        counts, groups = [], []
        for table in (a, b):
            groups.append(np.searchsorted(cuts, table["end"]))
            counts.append(np.concatenate(([0], np.cumsum(np.bincount(groups[-1], minlength=len(cuts))))))
        base = 0
        for table, group, before, side in ((a, groups[0], counts[1][groups[0]], self.a),
                                           (b, groups[1], counts[0][groups[1] + 1], self.b)):
            last = np.isin(table["end"], cuts, assume_unique=True)
            out[table["at"] + before] = base + table["id"] + last * len(side.pieces)
            base += 2 * len(side.pieces)
        return list(map(self.written.__getitem__, out.tolist()))

    def align(self, doc_ids: pa.Array, texts: list[str | None]) -> pa.RecordBatch:
        size = len(texts)
        ids_a, ids_b = self.encode(texts)
        a, b = place(self.a, ids_a), place(self.b, ids_b)
        cuts = np.intersect1d(a["end"], b["end"], assume_unique=True)
        written = self.write_groups(a, b, cuts)
        n_a, n_b = (np.bincount(table["doc"], minlength=size) for table in (a, b))
        ends = np.cumsum(n_a + n_b).tolist()
        digests = [hashlib.sha256(b"".join(written[first:last])[:-1]).hexdigest() if last > first else ""
                   for first, last in zip([0, *ends], ends)]

        at_a, at_b = overlaps(a, b)
        doc = a["doc"].to_numpy()[at_a]
        width = len(self.b.pieces)
        pairs = (doc * len(self.a.pieces) + a["id"].to_numpy()[at_a]) * width + b["id"].to_numpy()[at_b]
        pairs, counts = np.unique(pairs, return_counts=True)
        owner = pairs // (width * len(self.a.pieces))
        links = pa.StructArray.from_arrays(
            [pa.array(x.astype(np.int32)) for x in (pairs // width % len(self.a.pieces), pairs % width, counts)],
            ["a", "b", "n"])
        offsets = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=size)))).astype(np.int32)
        n_groups = np.bincount(a["doc"].to_numpy()[np.searchsorted(a["end"], cuts)], minlength=size)
        return pa.RecordBatch.from_arrays(
            [doc_ids, *map(pa.array, (n_a, n_b, n_groups, np.bincount(doc, minlength=size), digests)),
             pa.ListArray.from_arrays(offsets, links)],
            ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])


def find_links(documents: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Each document's aligned tokens in numbers, with how often it links each pair of ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(path_a, path_b)
        for batch in batches:
            doc_ids, texts = batch.columns
            sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
            steps = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // BYTES_PER_STEP)) + 1
            for first, last in itertools.pairwise([0, *steps.tolist(), batch.num_rows]):
                yield aligner.align(doc_ids[first:last], texts[first:last].to_pylist())

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ALIGNED)


def count_pairs(found: DataFrame) -> DataFrame:
    """``a``, ``b``, how often the ids are linked anywhere, and whether ``b`` has no better partner."""
    counts = (found.select(F.inline("links")).groupBy("a", "b").agg(F.sum("n").alias("count")))
    # A group holds one row per id of the other side at most.
    return counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))


def align_tokens(documents: DataFrame, path_a: str, path_b: str, sent_pairs: int = SENT_PAIRS) -> DataFrame:
    """How every document's tokens under two tokenizers lie to each other, and how usual its links are.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` the stretches that both
    sides end together, ``n_links`` the pairs of tokens that share bytes.  A
    pair of ids counts as often as it is linked in all documents: ``n_best``
    is the number of links to the most frequent partner of their second id,
    ties included, and ``count_sum`` adds up the counts of all links.
    ``groups_sha256`` is the digest of the groups written as ids,
    ``a1,a2|b1;a3|b2,b3``.

    A text that is null or empty, or that a side's tokens don't spell byte for
    byte, has no tokens: zeros and an empty digest.  Rows that repeat a doc_id
    are documents of their own.  Both files must be readable under the same
    path on every machine.
    """
    spark = documents.sparkSession
    folder = scratch_path(spark, "aligned_tokens")
    # Stored, so that texts are encoded once and each row keeps the number it is given here.
    find_links(documents, path_a, path_b).withColumn("row", F.monotonically_increasing_id()).write.parquet(
        f"{folder}/documents")
    found = spark.read.parquet(f"{folder}/documents")
    count_pairs(found).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")

    # Most links are of few pairs. These are sent to the links; links of rarer pairs are dealt out.
    n_pairs = pairs.count()
    usual = 0
    if n_pairs > sent_pairs:
        usual = pairs.agg(F.percentile_approx("count", F.lit(1 - sent_pairs / n_pairs), F.lit(10_000))).first()[0]
    links = found.select("row", F.inline("links"))
    known = links.join(F.broadcast(pairs.where(F.col("count") > usual)), ["a", "b"], "left")
    if usual:
        rare = (known.where("count IS NULL").drop("count", "best")
                .join(pairs.where(F.col("count") <= usual), ["a", "b"]))
        known = known.where("count IS NOT NULL").unionByName(rare)
    sums = known.groupBy(F.col("row").alias("of")).agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    return (found.drop("links").join(sums, F.col("row") == F.col("of"), "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links",
                    *(F.coalesce(F.col(name), F.lit(0)).alias(name) for name in ("n_best", "count_sum")),
                    "groups_sha256"))
