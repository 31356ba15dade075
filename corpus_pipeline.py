"""From raw documents to the token ids of a training run, stage by stage.

Each stage takes the documents that the one before kept and is stored before
the next one starts, so a run that loses machines repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.llm import decontaminate, jobs, near_dedup, quality_rules, token_files
from quadrangle.session import scratch_path


def carried(docs: DataFrame) -> tuple[DataFrame, list[str], list]:
    """The documents with all columns but the text under names that no operator uses, these names, and the way back."""
    names = [column if column == "text" else f"carried {at}" for at, column in enumerate(docs.columns)]
    return docs.toDF(*names), names, [F.col(name).alias(column) for name, column in zip(names, docs.columns)]


def drop_low_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the fixed rules and the rules learned from the labels.

    Null and empty texts fail the fixed rules; repeated rows are judged alike.
    """
    rules = quality_rules.train(docs, jobs.read(spark, base_dir, "labels"))
    renamed, names, back = carried(docs)
    return quality_rules.judge(renamed, rules, names).where("kept").select(*back)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Documents without words are copies of nothing and stay; rows that repeat an id stay or go together.
    """
    copies = near_dedup.near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark.

    Null and empty texts hold none; an empty benchmark leaves all documents.
    """
    renamed, names, back = carried(docs)
    found = decontaminate.find_passages(renamed, jobs.read(spark, base_dir, "benchmark"), names)
    return found.where(F.size("spans") == 0).select(*back)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as their source's target needs them, in training order.

    Places are found for ids and sizes alone; the texts join them afterwards.
    Rows that share an id and a source take one place together, and texts
    without words are taken with the words around them.
    """
    sizes = (docs.select("doc_id", "source", jobs.word_count().alias("words"))
             .groupBy("doc_id", "source").agg(F.sum("words").alias("words")))
    places = (jobs.place_in_mix(sizes, F.col("words"))
              .select(F.col("row.doc_id").alias("id"), F.col("row.source").alias("of"), F.explode("times").alias("time")))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & F.col("source").eqNullSafe(F.col("of"))
    return docs.join(places, same).orderBy("time", "doc_id").select(*docs.columns)


def store_token_ids(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The token ids of all documents, stored in the order of the files that hold them.

    A null or empty text is its end token alone.
    """
    path = scratch_path(spark, "corpus_token_ids")
    order = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    token_files.write_shards(docs, order, jobs.tokenizer("word_bpe_49k.json"), jobs.END_ID, path)
    return token_files.read_documents(spark, path)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("token ids", store_token_ids),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents of a table folder; returns what the last one returns."""
    docs = jobs.read(spark, base_dir, "documents")
    folder = scratch_path(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
