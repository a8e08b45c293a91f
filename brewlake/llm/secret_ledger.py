"""Scan a history of text versions for secrets, each content once.

Every version of every path is addressed by the SHA-256 of its text (its blob). A
ledger remembers which blobs were scanned under which version of the rules, so a run
scans only pairs of blob and rules that no earlier run has seen, however many paths
or commits carry the blob. Findings are stored per blob and joined back to all paths.

Everything is built-in DataFrame functions; texts are matched by the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from brewlake.sinks.storage import exists, new_work_dir

#: Change this when RULES change; blobs are then scanned again.
RULES_VERSION = "2024-1"
#: Kind of secret: pattern, and the characters that its last group must have at least.
#: Kinds are listed in the order in which spans with the same start are reported.
RULES = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", 6),
    "access": (r"()(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"()([0-9a-f]{24,})", 24),
}
_SPAN = "array<struct<start:bigint,kind:int,end:bigint>>"


def _pieces(kind: int, pattern: str):
    """Each match of a pattern in ``text`` with the length of the text before it, back to the match before."""
    gaps = F.transform(F.split("text", pattern, -1), F.length).alias("gap")
    hits = F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("hit")
    return F.transform(F.arrays_zip(gaps, hits), lambda x: F.struct(F.lit(kind).alias("kind"), x["gap"].alias("gap"), x["hit"].alias("hit")))


def _count(kind: int, name: str):
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{name}")


def _matches(texts: DataFrame) -> DataFrame:
    """One row per match of a rule in ``text``: blob, kind (its place in RULES), start and end in characters.

    A text splits at its matches; the lengths of the pieces and of the matches between
    them, summed up along the text, are the places of the matches.
    """
    found = [_pieces(kind, pattern) for kind, (pattern, _) in enumerate(RULES.values())]
    rows = texts.select("blob", F.posexplode(F.concat(*found)).alias("at", "m")).select("blob", "at", "m.*").filter("hit is not null")
    value = F.coalesce(*[F.when(F.col("kind") == k, F.regexp_extract("hit", p, 2)) for k, (p, _) in enumerate(RULES.values())])
    least = F.coalesce(*[F.when(F.col("kind") == k, F.lit(n)) for k, (_, n) in enumerate(RULES.values())])
    rows = rows.select("blob", "at", "kind", "gap", F.length("hit").alias("size"), (F.length(value) >= least).alias("holds"))
    along = Window.partitionBy("blob", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("size")).over(along)
    return rows.withColumn("end", end).filter("holds").select("blob", "kind", (F.col("end") - F.col("size")).alias("start"), "end")


def blob_of(text: Column) -> Column:
    """The address of a text, a null one being empty."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def scan_history(versions: DataFrame, ledger: str, path: str = "path", text: str = "text") -> DataFrame:
    """Scan the blobs that the ledger lacks, extend it, and return the spans of every version.

    ``ledger`` is a folder that this function fills: ``scanned`` (blob, rules_version)
    and ``findings`` (blob, rules_version, spans). Findings are written before the blobs
    count as scanned, so a run that stops between the two scans them again.

    Returns one row per row of ``versions``: path, blob and spans (start, kind, end in
    characters, end exclusive, sorted by start and kind). A null text is an empty one.
    Paths may be null or repeat, with one text or with several.
    """
    spark = versions.sparkSession
    versions = versions.select(F.col(path).alias("path"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn(
        "blob", blob_of(F.col("text"))
    )
    # One text per blob, however many paths and versions carry it.
    texts = versions.groupBy("blob").agg(F.first("text").alias("text"))
    if exists(spark, f"{ledger}/scanned"):
        seen = spark.read.parquet(f"{ledger}/scanned").filter(F.col("rules_version") == RULES_VERSION)
        texts = texts.join(seen, "blob", "left_anti")
    new = (
        _matches(texts)
        .groupBy("blob")
        .agg(F.array_sort(F.collect_set(F.struct("start", "kind", "end"))).cast(_SPAN).alias("spans"))
        .withColumn("rules_version", F.lit(RULES_VERSION))
    )
    new.write.mode("append").parquet(f"{ledger}/findings")
    texts.select("blob", F.lit(RULES_VERSION).alias("rules_version")).write.mode("append").parquet(f"{ledger}/scanned")
    findings = (
        spark.read.parquet(f"{ledger}/findings")
        .filter(F.col("rules_version") == RULES_VERSION)
        .groupBy("blob")
        .agg(F.first("spans").alias("spans"))
    )
    return (
        versions.select("path", "blob")
        .join(findings, "blob", "left")
        .select("path", "blob", F.coalesce("spans", F.array().cast(_SPAN)).alias("spans"))
    )


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with a mark in place of each span; spans that overlap get one. Null spans change nothing."""

    def add(done, span):
        kept = F.when(
            span["start"] >= done["at"],
            F.concat(done["text"], F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int")), F.lit(mark)),
        ).otherwise(done["text"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), kept.alias("text"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("text"))
    rest = lambda done: F.concat(done["text"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))
    return F.when(spans.isNull() | (F.size(spans) == 0), text).otherwise(F.aggregate(spans, start, add, rest))


def span_digests(scanned: DataFrame) -> DataFrame:
    """Per document: matches of each kind, and its spans as kind:start:end, joined by commas, with their SHA-256."""
    kinds = F.array(*[F.lit(k) for k in RULES])
    joined = F.array_join(
        F.transform("spans", lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    counts = [_count(kind, name) for kind, name in enumerate(RULES)]
    return scanned.select(
        F.col("path").alias("doc_id"), *counts, F.sha2(joined.cast("binary"), 256).alias("base_sha256"), joined.alias("spans")
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the secrets of every document, starting a ledger of its own."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return span_digests(scan_history(documents, new_work_dir(spark, "secret-ledger"), path="doc_id"))
