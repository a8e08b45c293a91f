import random
from collections import Counter

import numpy as np
import pyarrow as pa

from brewlake.llm import language_model
from brewlake.llm.language_model import (
    AROUND,
    CLASSES,
    FREQUENT,
    SHARED,
    contexts,
    document_likelihood,
    log_probabilities,
    pseudo_likelihood,
    start_weights,
    train,
)
from brewlake.llm.text_blocks import text_blocks, words_of


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    around, words = rng.integers(0, CLASSES + 1, (len(AROUND), 40)), rng.integers(0, CLASSES, 40)
    w = {k: v.astype(np.float64) for k, v in start_weights().items()}
    loss = lambda w: -log_probabilities(w, around)[1][np.arange(40), words].mean()
    after = {k: v.copy() for k, v in w.items()}
    train(after, around, words, 1.0)
    for name, at in (("near", (1, around[1, 3], 4)), ("out", (2, words[0])), ("bias", (5,)), ("out_bias", (words[1],))):
        up, down = ({k: v.copy() for k, v in w.items()} for _ in range(2))
        up[name][at] += 1e-5
        down[name][at] -= 1e-5
        assert abs((loss(up) - loss(down)) / 2e-5 - (w[name][at] - after[name][at])) < 1e-6


def test_context_ends_with_the_document():
    assert contexts(np.array([1, 2, 3, 4]), np.array([0, 3, 3, 4])).tolist() == [
        [CLASSES, CLASSES, 1, CLASSES],
        [CLASSES, 1, 2, CLASSES],
        [2, 3, CLASSES, CLASSES],
        [3, CLASSES, CLASSES, CLASSES],
    ]


def test_shuffled_words_score_lower(spark):
    """Sentences of a fixed pattern, and the same words in random order, which the model must find less likely."""
    rng = random.Random(1)
    groups = [["the", "a"], ["cat", "dog", "bird"], ["sees", "hears"], ["big", "small"], ["trees", "boats"]]
    sentence = lambda: [rng.choice(g) for g in groups]
    rows = [(i, " ".join(w for _ in range(40) for w in sentence())) for i in range(400)]
    for i in range(400, 440):
        words = [w for _ in range(40) for w in sentence()]
        rng.shuffle(words)
        rows.append((i, " ".join(words)))
    got = {r.doc_id: r.per_word for r in pseudo_likelihood(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    ordered, shuffled = [got[i] for i in range(400)], [got[i] for i in range(400, 440)]
    assert np.mean([s < min(ordered) for s in shuffled]) > 0.95


def test_rare_words_score_lower(spark, monkeypatch):
    """The same sentence with a word that stands everywhere, and with one of the same class that stands once."""
    rng = random.Random(2)
    usual = [f"w{i}" for i in range(600)]
    texts = [" ".join(rng.choices(usual, k=50)) for _ in range(400)]
    hashes = lambda words: words_of(next(text_blocks(pa.array([" ".join(words)])))).hashes
    frequent = Counter(" ".join(texts).split()).most_common()
    common = frequent[FREQUENT + 50][0]
    shared = hashes([common])[0] % np.uint64(SHARED)
    made_up = [f"zq{i}" for i in range(2000)]
    once = made_up[np.flatnonzero(hashes(made_up) % np.uint64(SHARED) == shared)[0]]
    rows = [(i, t) for i, t in enumerate([f"w1 {common} w2", f"w1 {once} w2", *texts])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    n = Counter(" ".join(t for _, t in rows).split())
    for common_words in (100_000, 500):  # all words are held by every task; most words are joined
        monkeypatch.setattr(language_model, "COMMON", common_words)
        got = {r.doc_id: r.log_likelihood for r in pseudo_likelihood(docs).collect()}
        assert len(got) == len(rows)
        assert abs(got[0] - got[1] - np.log(n[common] / n[once])) < 1e-4


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, " \n", 0), (4, "x", 0), (4, "x", 0), (5, "w " * 50_000, 0)], "doc_id long, text string, n_words int")
    rows = sorted(pseudo_likelihood(docs).collect())
    assert [r.n_words for r in rows] == [0, 0, 0, 1, 1, 50_000]
    assert all((r.per_word is None) == (r.n_words == 0) and r.log_likelihood <= 0 for r in rows)
    assert rows[3] == rows[4]
    assert pseudo_likelihood(docs.limit(0)).count() == 0


def test_partitions_do_not_matter(spark, monkeypatch):
    """The same rows in one partition and in many, with several shards, some of them without documents."""
    monkeypatch.setattr(language_model, "SHARD_WORDS", 3000)
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(rng.choices(words[i % 7 :: 7], k=rng.choice([3, 60, 900])))) for i in range(200)] + [(7, "again " * 40)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    one, many = (sorted(tuple(r) for r in pseudo_likelihood(d).collect()) for d in (docs.coalesce(1), docs.repartition(13)))
    assert [r[:2] for r in one] == [r[:2] for r in many]
    assert np.allclose([r[3] for r in one], [r[3] for r in many], atol=1e-3)


def test_scores_word_by_word(spark):
    """Each word's logarithm of class probability and share, from plain loops over the fitted network."""
    rng = random.Random(6)
    texts = [" ".join(rng.choices([f"w{i}" for i in range(400)], k=30)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known, others = language_model.vocabulary(language_model.word_counts(docs))
    assert others.isEmpty()
    w = language_model.fit_language_model(docs, known)
    name = {x: i for i, x in enumerate(known.words.tolist())}
    count = Counter(" ".join(texts).split())
    hashed = lambda word: name[int(words_of(next(text_blocks(pa.array([word])))).hashes[0])]
    class_of = {x: int(known.classes[hashed(x)]) for x in count}
    class_size = Counter()
    for x, n in count.items():
        class_size[class_of[x]] += n
    got = {r.doc_id: r.log_likelihood for r in pseudo_likelihood(docs).collect()}
    for i, text in enumerate(texts[:5]):
        words, total = text.split(), 0
        for at, x in enumerate(words):
            near = [class_of[words[at + k]] if 0 <= at + k < len(words) else CLASSES for k in AROUND]
            hidden = np.tanh(w["bias"] + sum(w["near"][k][c] for k, c in enumerate(near)))
            odds = np.exp((hidden @ w["out"] + w["out_bias"]).astype(np.float64))
            total += np.log(odds[class_of[x]] / odds.sum()) + np.log(count[x] / class_size[class_of[x]])
        assert abs(got[i] - total) < 0.01


def test_whole_table(spark, data_root):
    rows = document_likelihood(spark, str(data_root / "sf0.01")).collect()
    assert len({r.doc_id for r in rows}) == len(rows) == spark.read.parquet(str(data_root / "sf0.01/documents.parquet")).count()
    # What stands around a word says more than how often each word occurs.
    texts = spark.read.parquet(str(data_root / "sf0.01/documents.parquet")).select("text")
    words = words_of(next(text_blocks(texts.toArrow()["text"], 1 << 40)))
    n = np.unique(words.hashes, return_counts=True)[1]
    by_frequency = np.sum(n * np.log(n / n.sum())) / n.sum()
    assert sum(r.log_likelihood for r in rows) / sum(r.n_words for r in rows) > by_frequency
