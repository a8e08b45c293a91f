"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it wrote. A run that goes on in the folder of a
stopped one starts with the first stage that had not finished.

Rows without a doc_id are judged by their text like all others, and are never taken for
copies of another. Of rows that repeat a doc_id, one stays.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm.decontamination import contamination
from brewlake.llm.packing import TOKENIZER, pack_documents
from brewlake.llm.quality import THRESHOLD, fit_quality, with_quality
from brewlake.llm.secret_ledger import blob_of, redacted, scan_history
from brewlake.llm.similarity_join import similar_groups
from brewlake.sinks.storage import cut_lineage, exists, new_work_dir


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores before it if the table has such a column."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality network rejects; it learns from ``labels``."""
    weights, score = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")), free_name(docs, "text_quality")
    return with_quality(docs, weights, score=score).filter(F.col(score) >= THRESHOLD).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    judged = similar_groups(docs.filter("doc_id is not null"))
    judged = judged.groupBy("doc_id").agg(F.count("*").alias("rows"), F.min("component_id").alias("component_id"))
    settled = cut_lineage(judged.filter("doc_id != component_id or rows > 1").selectExpr("doc_id", "doc_id = component_id as stays"))
    repeated = docs.join(settled.filter("stays").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return docs.join(settled.select("doc_id"), "doc_id", "left_anti").select(*docs.columns).unionByName(repeated.select(*docs.columns))


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark passages to a twentieth or more."""
    key = free_name(docs, "document_key")
    rows = docs.withColumn(key, F.coalesce("doc_id", F.xxhash64("text")))  # a row without an id goes by its text
    judged = contamination(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), doc_id=key)
    found = judged.filter("contaminated").select(F.col("doc_id").alias(key)).distinct()
    return rows.join(found, key, "left_anti").select(*docs.columns)


def documents_without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in a text by a mark; n_chars follows the text."""
    blob, spans = free_name(docs, "secret_blob"), free_name(docs, "secret_spans")
    found = scan_history(docs, new_work_dir(spark, "secret-ledger"), path="doc_id").filter(F.size("spans") > 0)
    found = found.groupBy(F.col("blob").alias(blob)).agg(F.first("spans").alias(spans))
    rows = docs.withColumn(blob, blob_of(F.col("text"))).join(found, blob, "left").withColumn("text", redacted(F.col("text"), F.col(spans)))
    n_chars = F.when(F.col(spans).isNotNull(), F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return rows.withColumn("n_chars", n_chars).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 4096 tokens beside documents on the same matter."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("decontamination", clean_documents),
    ("secrets", documents_without_secrets),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str, place: str | None = None) -> DataFrame:
    """Apply all stages to ``documents``; each result is written as Parquet and read by the next stage.

    ``place`` is the folder for the results, a new one by default. Given the folder of a
    stopped run, stages that had finished there are not run again.
    """
    place = place or new_work_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        if not exists(spark, f"{place}/{name}/_SUCCESS"):
            stage(spark, docs, sf_dir).write.mode("overwrite").parquet(f"{place}/{name}")
        docs = spark.read.parquet(f"{place}/{name}")
    return docs
