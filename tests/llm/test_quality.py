import zlib

import numpy as np
import pyarrow as pa

from brewlake.llm.quality import UNITS, _gradients, document_quality, fit_quality, scores, start_weights, with_quality
from brewlake.llm.text_blocks import text_blocks


def test_held_out_accuracy(spark, data_root):
    folder = str(data_root / "sf0.1")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = document_quality(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in rows)
    held = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    assert len(held) > 100
    assert np.mean([a == b for a, b in held]) > 0.97


def test_gradients_match_differences():
    block = next(text_blocks(pa.array(["One two two three. " * 20, "SHOUT!! " * 40, "x"])))
    labels, w = np.array([1, 0, 1], np.float32), start_weights(3)
    loss = lambda: -np.mean(np.log(np.where(labels == 1, scores(w, block), 1 - scores(w, block))))
    grads = _gradients(w, block, labels)
    for name, at in (("out", (0,)), ("dense", (2, UNITS - 1)), ("dense_bias", (1,)), ("bias", (4,)), ("repeat", (3,)), ("bytes", (0, 32, 5)), ("bytes", (2, 116, 1))):
        kept, step = w[name][at], 1e-2
        w[name][at] = kept + step
        up = loss()
        w[name][at] = kept - step
        down = loss()
        w[name][at] = kept
        assert abs((up - down) / (2 * step) - grads[name][at]) < 2e-3


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (1, None, 5), (2, "", 6), (3, "ab" * 50_000, 7), (None, "x", 8)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, 1), (2, None), (3, 0), (3, 0), (9, 1)], "doc_id long, quality int")
    weights = fit_quality(docs, labels)
    rows = with_quality(docs, weights, score="text_quality").orderBy("score").collect()
    assert [(r.doc_id, r.text, r.score) for r in rows] == [(r.doc_id, r.text, r.score) for r in docs.orderBy("score").collect()]
    assert rows[0].text_quality == rows[1].text_quality == rows[2].text_quality
    assert with_quality(docs.limit(0), fit_quality(docs.limit(0), labels)).count() == 0


def test_a_score_does_not_depend_on_its_neighbours():
    texts = ["", "a", "ab", "One text. " * 100, "z " * 200]
    w = start_weights(1)
    together = np.concatenate([scores(w, b) for b in text_blocks(pa.array(texts))])
    apart = [scores(w, next(text_blocks(pa.array([t]))))[0] for t in texts]
    assert np.allclose(together, apart, atol=1e-6)
