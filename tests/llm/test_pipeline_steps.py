"""The stages that turn raw documents into training data, each on small rows made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as CP

COLUMNS = "doc_id long, text string, source string, n_words string"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("tables"))
    draw = np.random.default_rng(2)
    passage = " ".join(f"exam{n}" for n in range(30))
    texts = {i: " ".join(f"w{n}" for n in draw.integers(0, 5000, 200)) for i in range(40)}
    texts[20] = texts[10] + " end"
    texts[21] = texts[21] + " " + passage
    texts |= {50: None, 51: "", 52: "too short"}
    rows = [(i, text, None if i % 5 == 0 else f"s{i % 3}", "x") for i, text in texts.items()]
    documents = spark.createDataFrame(rows + rows[3:4], COLUMNS)
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0), (None, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(
        f"{base}/labels.parquet")
    return documents, base


def ids(found):
    return sorted(row.doc_id for row in found.select("doc_id").collect())


@pytest.mark.parametrize("stage, gone", [
    (CP.drop_low_quality, {50, 51, 52}), (CP.drop_near_duplicates, {20}), (CP.drop_contaminated, {21})])
def test_filters_drop_what_they_name_and_keep_rows_whole(spark, tables, stage, gone):
    documents, base = tables
    found = stage(spark, documents, base)
    assert found.schema.names == documents.schema.names
    assert sorted(map(str, found.collect())) == sorted(
        str(row) for row in documents.collect() if row.doc_id not in gone)
    assert stage(spark, documents.limit(0), base).count() == 0


def test_mix_takes_whole_rows_at_most_twice(spark, tables):
    documents, base = tables
    found = CP.mix_sources(spark, documents, base)
    taken = {tuple(row)[:-1]: row["count"] for row in found.groupBy(*found.columns).count().collect()}
    stored = {tuple(row)[:-1]: row["count"] for row in documents.groupBy(*documents.columns).count().collect()}
    assert taken and all(count <= 2 * stored[row] for row, count in taken.items())
    words = F.sum(F.size(F.split("text", " ")))
    total = documents.where("doc_id < 50").agg(words).first()[0]
    assert abs(found.where("doc_id < 50").agg(words).first()[0] - 1.5 * total) < 4 * 230
    assert CP.mix_sources(spark, documents.limit(0), base).count() == 0


def test_token_ids_cover_every_row(spark, tables):
    documents, base = tables
    documents.where("doc_id > 35").write.parquet(f"{base}/last_ones")
    found = CP.store_token_ids(spark, spark.read.parquet(f"{base}/last_ones"), base)
    assert ids(found) == [36, 37, 38, 39, 50, 51, 52]
    assert {row.doc_id for row in found.where("n_tokens = 1").collect()} == {50, 51}
