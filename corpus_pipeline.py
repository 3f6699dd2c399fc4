"""From raw documents to training tokens, one written table after the other.

Toxic documents go first, then boilerplate lines, near copies and documents that
give away benchmark questions; what is left is encoded. Every stage takes
``(spark, docs, tables_dir)`` and works on all that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickermood.llm import bpe, decontaminate, line_templates, simhash, toxicity
from tickermood.llm.common import read
from tickermood.llm.queries import vocabulary
from tickermood.workspace import job_dir


def with_row_key(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Add ``_row``, which no two rows share and no row lacks.

    That is ``doc_id`` where it identifies every row. Otherwise rows are numbered, and
    stored with their numbers so that these are the same whenever the rows are read.
    """
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return docs.withColumn("_row", F.col("doc_id"))
    folder = job_dir(spark, "numbered_documents")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    return spark.read.parquet(folder)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that a model fitted on ``labels`` doesn't call toxic."""
    machine = toxicity.train(docs, read(spark, tables_dir, "labels"))
    return docs.where(toxicity.score(machine) < toxicity.THRESHOLD)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut out lines that recur across documents; ``n_chars`` follows the text."""
    kept = line_templates.drop_recurring_lines(with_row_key(spark, docs), key="_row", dropped="_dropped")
    return kept.withColumn("n_chars", F.when(F.col("_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first row of each near-duplicate group."""
    rows = with_row_key(spark, docs)
    first = simhash.near_duplicates(rows, key="_row", shingle=3, max_bits=2).where("_row = component_id").select("_row")
    return rows.join(first, "_row", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question or a passage of one."""
    rows = with_row_key(spark, docs)
    leaks = decontaminate.contaminated(rows, read(spark, tables_dir, "benchmark"), key="_row")
    return rows.join(leaks.select("_row").distinct(), "_row", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace each text by its token ids, and columns named like the results."""
    encoded = bpe.with_token_ids(docs, vocabulary()).drop("text")
    return encoded.withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near-duplicate documents", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each one's result written and read again."""
    docs, folder = read(spark, tables_dir, "documents"), job_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
