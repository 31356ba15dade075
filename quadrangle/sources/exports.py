"""JSON exports with NULLs written out, and the intake and storage of PDF uploads."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.functions import columns as C

PDF_URL_PREFIX = "/uploads/pdfs/"
PDF_MIME = "application/pdf"
PDF_MAGIC = b"%PDF-"


def iso_utc(ts: str | Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSSSSZ`` in UTC."""
    return F.date_format(C.utc_wall_clock(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def leave_json(faculty_leave: DataFrame) -> DataFrame:
    """(leave_id, json): each leave request as one JSON object, NULL values kept."""
    obj = F.struct("leave_id", "faculty_id",
                   F.date_format("from_date", "yyyy-MM-dd").alias("from_date"),
                   F.date_format("to_date", "yyyy-MM-dd").alias("to_date"),
                   "reason", "status", iso_utc("applied_on").alias("applied_on"))
    return faculty_leave.select("leave_id",
                                F.to_json(obj, {"ignoreNullFields": "false"}).alias("json"))


def write_json_lines(df: DataFrame, path: str) -> None:
    """A single text column written as JSON lines (one object per line)."""
    df.select("json").write.mode("overwrite").text(path)


def read_uploads(spark: SparkSession, path: str, mime_types: DataFrame | None = None) -> DataFrame:
    """Uploaded files as (name, mime_type, uploaded_at, content) via the binaryFile source.

    The upload time is the file's modification time; a declared MIME type can
    be joined in by name.
    """
    files = (spark.read.format("binaryFile").load(path)
             .select(F.col("_metadata.file_name").alias("name"),
                     F.col("modificationTime").alias("uploaded_at"), "content"))
    if mime_types is None:
        return files.withColumn("mime_type", F.lit(None).cast("string"))
    return files.join(mime_types.select("name", "mime_type"), "name", "left")


def ingest_pdfs(uploads: DataFrame) -> DataFrame:
    """Keep PDFs only, renamed ``<epoch ms>-<original name>``, with their public link.

    A file is a PDF when its declared MIME type says so; with no declared
    type, when its content starts with the PDF signature.  A name saying
    ``.pdf`` proves nothing.
    """
    declared = F.col("mime_type")
    magic = F.substring("content", 1, len(PDF_MAGIC)) == F.lit(PDF_MAGIC)
    is_pdf = F.when(declared.isNotNull() & (declared != ""), F.lower(declared) == PDF_MIME) \
        .otherwise(F.coalesce(magic, F.lit(False)))
    stored = F.concat(F.unix_millis("uploaded_at").cast("string"), F.lit("-"), F.col("name"))
    return (uploads.where(is_pdf)
            .select(F.col("name").alias("original_name"), stored.alias("file_name"),
                    F.concat(F.lit(PDF_URL_PREFIX), stored).alias("url"),
                    "uploaded_at", "content"))


def write_files(files: DataFrame, folder: str) -> int:
    """Write each row's ``content`` to a file of its own, ``file_name`` under ``folder``; returns how many.

    Tasks write side by side.  A task that is tried again writes the same
    files again, so each is there once.  ``folder`` must be shared storage
    that exists.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = FileSystem.from_uri(folder)
        for batch in batches:
            for name, content in zip(*batch.columns):
                with storage.open_output_stream(f"{root}/{name}") as out:
                    out.write(content.as_buffer())
            yield pa.RecordBatch.from_arrays([batch.column(0)], ["file_name"])

    return files.select("file_name", "content").mapInArrow(write, "file_name string").count()


def store_uploads(uploads: DataFrame, folder: str) -> DataFrame:
    """Store uploaded PDFs under their public names and say what became of every upload.

    ``uploads`` has ``id``, ``name``, ``uploaded_at`` and ``content``.  Only
    content that starts as a PDF does is stored; ``outcome`` is stored or
    not_pdf.  ``size`` and ``sha256`` are read back from the stored file.
    Uploads of one name within the same millisecond would share a file, so
    names should be unique.
    """
    spark = uploads.sparkSession
    is_pdf = F.coalesce(F.substring("content", 1, len(PDF_MAGIC)) == F.lit(PDF_MAGIC), F.lit(False))
    named = uploads.select("id", "content", F.when(is_pdf, F.concat(
        F.unix_millis("uploaded_at").cast("string"), F.lit("-"), F.col("name"))).alias("file_name"))
    storage, root = FileSystem.from_uri(folder)
    storage.create_dir(root, recursive=True)
    write_files(named.where("file_name IS NOT NULL"), folder)
    stored = (spark.read.format("binaryFile").load(folder)
              .select(F.col("_metadata.file_name").alias("file_name"), F.col("length").alias("size"),
                      F.sha2("content", 256).alias("sha256")))
    return (named.drop("content").join(stored, "file_name", "left")
            .select("id", F.when(F.col("file_name").isNull(), "not_pdf").otherwise("stored").alias("outcome"),
                    "file_name", F.concat(F.lit(PDF_URL_PREFIX), "file_name").alias("url"), "size", "sha256"))
