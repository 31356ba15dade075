"""The operators bound to a folder of tables: ``job(spark, base_dir)`` returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadrangle.llm import (alignment, curriculum, decontaminate, lines, near_dedup, passages, quality_rules,
                            ranked_search, sharding, token_counts, token_files, url_filter)
from quadrangle.llm.url_filter import UrlRule
from quadrangle.session import scratch_path

SHARDS = 16

#: Ids of the end-of-document token and the context length that counts are held against.
END_ID = 1
CONTEXT_TOKENS = 4096

URL_RULES = [UrlRule("com", "/", "allow"), UrlRule("example.com", "/en/", "block"),
             UrlRule("www.example.com", "/en/", "allow"), UrlRule("net", "/es/", "block"),
             UrlRule("net", "/fr/", "block")]

#: Weights of the sources in order of their names, over and over, and how each kind is spread
#: over the run: evenly, first more, or later more.
SOURCE_WEIGHTS = (3, 1, 2)
SCHEDULES = {0: curriculum.CONSTANT, 1: ((0.0, 1.5), (1.0, 0.5)), 2: ((0.0, 0.5), (1.0, 1.5))}
MIX_SHARE = 1.5
MOST_REPEATS = 2


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shard among 16 and among 17, with its size and checksum."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    return sharding.assign_shards(rows, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def filter_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by its url; what pages hold labels the urls to learn from."""
    pages = read(spark, base_dir, "pages")
    return url_filter.judge_urls(pages, URL_RULES, url_filter.labelled_by_content(pages)).drop("url")


def rate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    documents = read(spark, base_dir, "documents")
    rules = quality_rules.train(documents, read(spark, base_dir, "labels"))
    return quality_rules.judge(documents, rules, ["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")


def find_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    found = decontaminate.find_passages(read(spark, base_dir, "documents"),
                                        read(spark, base_dir, "benchmark"), ["doc_id"])
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["last"] - x["first"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))


def write_token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store all documents' ids in order of doc_id, and read back where each one lies."""
    path = scratch_path(spark, "token_ids")
    token_files.write_shards(read(spark, base_dir, "documents"), [F.col("doc_id")],
                             tokenizer("word_bpe_49k.json"), END_ID, path)
    return token_files.read_documents(spark, path)


def count_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of all documents, starting from an empty cache."""
    counts = token_counts.count_tokens(read(spark, base_dir, "documents"), tokenizer("piece_bpe_32k.model"),
                                       scratch_path(spark, "token_counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def word_count() -> Column:
    return F.regexp_count(F.coalesce(F.col("text"), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))


def place_in_mix(documents: DataFrame, size: Column) -> DataFrame:
    """Documents with their sources' targets and their training positions."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    kind = (rank % len(SOURCE_WEIGHTS)).cast("int")
    sources = (documents.groupBy("source").agg(F.sum(size.cast("long")).alias("source_size"))
               .withColumn("schedule", kind))
    weight = F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), F.col("schedule") + 1)
    targets = curriculum.source_targets(sources, weight, MIX_SHARE, MOST_REPEATS).checkpoint()
    return curriculum.place_documents(documents, F.col("doc_id"), F.col("source"), size, targets,
                                      SCHEDULES, MOST_REPEATS)


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the mix takes of every document, in order of first use; documents left out come last."""
    sizes = read(spark, base_dir, "documents").select("doc_id", "source", word_count().alias("words"))
    placed = place_in_mix(sizes, F.col("words"))
    return (placed.select("row.doc_id", "size", "source_size", "target",
                          (F.col("size") * F.size("times")).alias("taken"), "times")
            .orderBy(F.try_element_at("times", F.lit(1)).asc_nulls_last(), "doc_id"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's group of near copies, of which the one with the smallest id is kept."""
    return near_dedup.near_duplicates(read(spark, base_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, with a digest of what is kept."""
    return passages.remove_repeated(read(spark, base_dir, "documents"), digest=True)


def search_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that come closest to each benchmark item."""
    return ranked_search.best_documents(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))


def drop_common_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many lines of every document stand in ten or more, with a digest of the other lines."""
    return lines.drop_common_lines(read(spark, base_dir, "documents"), digest=True)


def align_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How a byte-level tokenizer's tokens lie to those of a piece tokenizer, for every document."""
    return alignment.align_tokens(read(spark, base_dir, "documents"), tokenizer("byte_bpe_50k.json"),
                                  tokenizer("piece_bpe_32k.model"))
