"""The operators applied to whole tables: ``(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds ``documents``, ``labels``, ``pages``, ``benchmark`` and
``embeddings`` as Parquet. The tokenizer's files are in the folder that the
environment variable TOKENIZER_DIR names on the driver; executors read them from
the same path.
"""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickermood.llm import (
    bpe,
    decontaminate,
    html_extract,
    license_scan,
    line_templates,
    page_examples,
    pivot_index,
    simhash,
    token_counts,
    toxicity,
    warc_archive,
)
from tickermood.llm.common import read
from tickermood.workspace import job_dir


def vocabulary() -> str:
    return posixpath.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many documents and tokens every context limit keeps and cuts."""
    lengths = bpe.with_token_count(read(spark, tables_dir, "documents").select("text"), vocabulary())
    return token_counts.length_histogram(lengths.select("n_tokens"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC records and report on the records read back."""
    folder = job_dir(spark, "web_archive")
    warc_archive.write_archive(read(spark, tables_dir, "pages"), folder, captured="1970-01-01T00:00:00Z")
    return warc_archive.capture_report(warc_archive.read_archive(spark, folder))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link vectors at a cosine of 0.95 and keep one of each group."""
    return pivot_index.near_duplicates(read(spark, tables_dir, "embeddings"))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that recur across unrelated documents."""
    return line_templates.drop_recurring_lines(read(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    machine = toxicity.train(docs, read(spark, tables_dir, "labels").where(~held_out))
    return toxicity.with_toxicity(docs, machine).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return license_scan.license_notices(read(spark, tables_dir, "documents"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document, with digests of ids and decoded text."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return bpe.with_round_trip(docs, vocabulary()).drop("text")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents, linked at two differing bits."""
    found = simhash.near_duplicates(read(spark, tables_dir, "documents"), shingle=3, max_bits=2)
    return found.withColumn("fingerprint", simhash.as_hex(F.col("fingerprint")))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark questions, re-parameterised ones included."""
    return decontaminate.contaminated(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    field = html_extract.fit(page_examples.labelled_pages())
    pages = html_extract.with_main_text(read(spark, tables_dir, "pages").select("page_id", "url", "html"), field)
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
