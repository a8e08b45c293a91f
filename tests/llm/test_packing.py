import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from brewlake.llm.packing import B, K1, Index, pack_documents, packed_documents


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(pieces, documents, tokenizer_file, window):
    """Every document's ids come back, sequences have no gaps, and padding is nowhere needed."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    docs, sequences = {}, {}
    for p in pieces:
        docs.setdefault(p.doc_id, []).append(p)
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert docs.keys() == {d for d, _ in documents}
    for doc, text in documents:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        at = 0
        for p in sorted(docs[doc], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            at += p.length
            crc = zlib.crc32(ids[p.start : at].tobytes())
            assert crc == (p.ids_crc32 if "ids_crc32" in p else zlib.crc32(p.ids))
        assert at == len(ids)
    for spans in sequences.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= window and at & (at - 1) == 0


TEXTS = [None, "", "   ", "It's Ünïcode text, don't you'll <|endoftext|> 12345", "a\x0bb\x1cc 　 é İI ΑΣ", "w " * 9000, "same text", "same text"]


def test_round_trip(spark, tokenizer_file):
    rows = list(enumerate(TEXTS))
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, start int")
    check(pack_documents(docs, tokenizer_file, window=256).collect(), rows, tokenizer_file, 256)
    check(pack_documents(docs, tokenizer_file, window=64, shard_bytes=20).collect(), rows, tokenizer_file, 64)
    assert pack_documents(docs.limit(0), tokenizer_file).count() == 0


def test_neighbours_share_a_window(spark, tokenizer_file):
    topics = ["cats purr softly at night", "ships sail beyond the harbour", "bread rises in a warm oven"]
    docs = spark.createDataFrame([(i, " ".join([topics[i % 3]] * 12)) for i in range(9)], "doc_id long, text string").coalesce(1)
    pieces = sorted(pack_documents(docs, tokenizer_file, window=128).collect(), key=lambda p: (p.sequence_id, p.offset))
    order = list(dict.fromkeys(p.doc_id % 3 for p in pieces))
    assert [p.doc_id % 3 for p in pieces] == sorted((p.doc_id % 3 for p in pieces), key=order.index)


def test_scores_count_every_term():
    """Documents of 60 to 200 distinct terms, some common and some rare, against the formula written out."""
    rng = np.random.default_rng(3)
    docs = [np.minimum(rng.zipf(1.3, size), 5000) for size in rng.integers(200, 900, 40)] + [np.array([7])]
    index = Index(np.concatenate(docs), np.cumsum([0, *map(len, docs)]))
    mean = np.mean([len(d) for d in docs])
    for seed in (0, 17, 40):
        expected = np.zeros(len(docs))
        for term in set(docs[seed].tolist()):
            held = sum(term in d for d in docs)
            for k, d in enumerate(docs):
                n = np.count_nonzero(d == term)
                expected[k] += np.log1p((len(docs) - held + 0.5) / (held + 0.5)) * n * (K1 + 1) / (n + K1 * (1 - B + B * len(d) / mean))
        assert np.allclose(index.scores(seed), expected)


def test_whole_table(spark, data_root, tokenizer_file):
    folder = str(data_root / "sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    check(packed_documents(spark, folder).collect(), rows, tokenizer_file, 4096)
