import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from brewlake.llm.gap_packing import OpenSequences, fill_gaps, whole_documents_packed


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(pieces, documents, tokenizer_file, window):
    """Every document's ids come back, only long ones are cut, sequences have no gaps. Returns sequences and ids."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    docs, sequences, total = {}, {}, 0
    for p in pieces:
        docs.setdefault(p.doc_id, []).append(p)
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert docs.keys() == {d for d, _ in documents}
    for doc, text in documents:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        total += len(ids)
        mine = sorted(docs[doc], key=lambda p: p.piece)
        assert [(p.piece, p.start, p.length) for p in mine] == [
            (k, k * window, min(window, len(ids) - k * window)) for k in range(-(-len(ids) // window))
        ]
        for p in mine:
            crc = zlib.crc32(ids[p.start : p.start + p.length].tobytes())
            assert crc == (p.ids_crc32 if "ids_crc32" in p else zlib.crc32(p.ids))
    for spans in sequences.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= window
    return len(sequences), total


TEXTS = [None, "", "   ", "It's Ünïcode text, don't 12345", "w " * 700, "w " * 63, "w " * 64, "same text", "same text"]


def test_round_trip(spark, tokenizer_file):
    rows = list(enumerate(TEXTS))
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, piece int, ids string")
    check(fill_gaps(docs, tokenizer_file, window=64).collect(), rows, tokenizer_file, 64)
    check(fill_gaps(docs, tokenizer_file, window=64, block_bytes=20).collect(), rows, tokenizer_file, 64)
    assert fill_gaps(docs.limit(0), tokenizer_file).count() == 0


def test_each_piece_goes_where_the_squares_stay_smallest():
    """Against the rule written out: try every open sequence with room and sum the squares anew."""
    rng, window = np.random.default_rng(5), 24
    sequences, gaps = OpenSequences(window), {}
    for length in rng.integers(1, window + 1, 400).tolist():
        def squares(sequence):
            left = {**gaps, sequence: gaps.get(sequence, window) - length}
            return sum(list(left.values()).count(g) ** 2 for g in range(1, window))

        room = [s for s, gap in gaps.items() if gap >= length]
        sequence, offset = sequences.place(length)
        assert offset == window - gaps.get(sequence, window)
        assert (sequence in room) if room else (sequence == len(gaps))
        assert not room or squares(sequence) == min(map(squares, room))
        gaps[sequence] = gaps.get(sequence, window) - length


def test_whole_table_needs_few_sequences(spark, data_root, tokenizer_file):
    folder = str(data_root / "sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    sequences, total = check(whole_documents_packed(spark, folder).collect(), rows, tokenizer_file, 2048)
    assert sequences <= 1.01 * total / 2048 + 1
