"""Token counts with a cache keyed by content and tokenizer.

A text's digest, together with the tokenizer file's, finds its count in the
cache.  Only texts that the cache lacks are encoded, each distinct one once,
and their counts are appended to the cache.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Iterator

import sentencepiece
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.llm.text import map_rows

CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens long"


@functools.cache
def load(path: str) -> sentencepiece.SentencePieceProcessor:
    """One tokenizer per Python worker."""
    return sentencepiece.SentencePieceProcessor(model_file=path)


def tokenizer_version(path: str) -> str:
    """Digest of the tokenizer's file, so that another model never shares counts."""
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    """Stored counts; none if nothing has been stored at ``path`` yet."""
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(documents: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every document.

    Null texts count as empty ones.  Rows that repeat a doc_id are counted
    each on their own.  The tokenizer's file must be readable under the same
    path on every machine, and ``cache_path`` must be shared storage.  A run
    that stops half-way leaves the cache as it was; counts stored twice by
    runs at the same time are harmless.
    """
    spark = documents.sparkSession
    version = tokenizer_version(tokenizer_path)
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = documents.select("doc_id", text.alias("text"))
    digests = texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                           F.unhex(F.sha2("text", 256)).alias("digest"))

    def stored() -> DataFrame:
        return (read_cache(spark, cache_path).where(F.col("tokenizer") == version)
                .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))

    # One document stands for all with its text, so copies are neither moved nor encoded.
    misses = (digests.join(stored(), "digest", "left_anti")
              .groupBy("digest").agg(F.min("doc_id").alias("first_id")))

    def encode(rows: Iterable[tuple]) -> Iterator[tuple]:
        model = load(tokenizer_path)
        for digest, content in rows:
            yield digest, version, len(model.encode(content))

    chosen = texts.join(misses, F.col("doc_id").eqNullSafe(F.col("first_id"))
                        & (F.unhex(F.sha2("text", 256)) == F.col("digest")))
    map_rows(chosen, ["digest", "text"], encode, CACHE_SCHEMA).write.mode("append").parquet(cache_path)
    return digests.join(stored(), "digest").select("doc_id", "n_bytes", "n_tokens")
