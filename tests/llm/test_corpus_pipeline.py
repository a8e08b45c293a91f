import pyspark.sql.functions as F
import pytest

import corpus_pipeline
from brewlake.llm.secret_ledger import redacted, scan_history

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, data_root):
    return str(data_root / "sf0.01")


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in texts], COLUMNS)


def test_quality_keeps_good_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.good_documents(spark, docs, folder)
    assert kept.schema.simpleString() == docs.schema.simpleString()
    shares = spark.read.parquet(f"{folder}/labels.parquet").join(kept.select("doc_id", F.lit(1).alias("kept")), "doc_id", "left")
    by_label = {r.quality: r.share for r in shares.groupBy("quality").agg(F.avg(F.coalesce("kept", F.lit(0))).alias("share")).collect()}
    assert by_label[1] > 0.98 and by_label[0] < 0.1


def test_one_of_each_group_stays(spark, folder):
    text = " ".join(f"w{i}" for i in range(80))
    docs = frame(spark, [(4, text), (2, text + " more"), (3, "other"), (5, None), (6, None), (7, "other")])
    assert sorted(r.doc_id for r in corpus_pipeline.distinct_documents(spark, docs, folder).collect()) == [2, 3, 5, 6]


def test_contaminated_documents_go(spark, folder):
    item = max((r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()), key=lambda t: len(t or ""))
    docs = frame(spark, [(1, f"see {item}"), (2, "clean"), (3, None), (4, f"{item} " + "word " * 25 * len(item.split()))])
    assert sorted(r.doc_id for r in corpus_pipeline.clean_documents(spark, docs, folder).collect()) == [2, 3, 4]


def test_secrets_are_replaced(spark, folder):
    # Made up for the test; not a credential.
    docs = frame(spark, [(1, "é😀 password=abcdef0123456789abcdef012345 end"), (2, "plain"), (3, None), (4, "token=abcdefg")])
    rows = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.documents_without_secrets(spark, docs, folder).collect()}
    assert rows == {1: ("é😀 [secret] end", 15), 2: ("plain", 5), 3: (None, 0), 4: ("[secret]", 8)}


def test_rows_without_id_repeated_rows_and_clashing_columns(spark, folder):
    """Every stage judges such rows like others; the secrets are made up for the test."""
    item = max((r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()), key=lambda t: len(t or ""))
    secret, passage = "x password=abcdefgh a secret=zyxwvuts end", " ".join(f"w{i}" for i in range(80))
    docs = frame(spark, [(None, item), (None, secret), (1, secret), (1, secret), (2, passage), (2, passage), (3, passage), (None, passage), (None, "clean")])
    names = ("text_quality", "secret_spans", "secret_blob", "document_key")
    for k, name in enumerate(names):
        docs = docs.withColumn(name, F.lit(k))
    rows = lambda df: sorted(((r.doc_id, r.text) for r in df.collect()), key=repr)
    whole = rows(docs)

    assert rows(corpus_pipeline.clean_documents(spark, docs, folder)) == [r for r in whole if r != (None, item)]
    left = corpus_pipeline.documents_without_secrets(spark, docs, folder)
    assert rows(left) == sorted(((d, "x [secret] a [secret] end" if t == secret else t) for d, t in whole), key=repr)
    one = corpus_pipeline.distinct_documents(spark, docs, folder)
    assert rows(one) == sorted([(None, item), (None, secret), (None, passage), (None, "clean"), (1, secret), (2, passage)], key=repr)
    good = corpus_pipeline.good_documents(spark, docs, folder)
    for df in (left, one, good):
        assert df.columns == docs.columns and {tuple(r) for r in df.select(*names).collect()} <= {(0, 1, 2, 3)}


def test_a_stopped_run_goes_on_after_its_last_stage(spark, folder, tmp_path, monkeypatch):
    calls = []
    count = lambda name, fails: lambda spark, docs, sf_dir: calls.append(name) or (docs.limit(3) if not fails else docs.select(F.raise_error(F.lit("stop"))))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("a", count("a", False)), ("b", count("b", True))])
    with pytest.raises(Exception, match="stop"):
        corpus_pipeline.run(spark, folder, str(tmp_path / "run"))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("a", count("a", False)), ("b", count("b", False))])
    assert corpus_pipeline.run(spark, folder, str(tmp_path / "run")).count() == 3 and calls == ["a", "b", "b"]


def test_redaction_leaves_no_span(spark, folder, scratch):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = scan_history(docs, f"{scratch}/a", path="doc_id").filter("size(spans) > 0")
    assert found.count() > 0
    clean = docs.join(found.withColumnRenamed("path", "doc_id"), "doc_id").select("doc_id", redacted(F.col("text"), F.col("spans")).alias("text"))
    assert scan_history(clean, f"{scratch}/b", path="doc_id").filter("size(spans) > 0").count() == 0


def test_whole_run(spark, folder):
    pieces = corpus_pipeline.run(spark, folder)
    totals = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all"))
    assert totals.filter("n != all").count() == 0
    assert 0 < totals.count() < spark.read.parquet(f"{folder}/documents.parquet").count()
