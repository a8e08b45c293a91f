import hashlib
import random
import re
from collections import Counter

import pyarrow as pa

from brewlake.llm.byte_dedup import deduplicated_strings, without_repeated_strings
from brewlake.llm.passage_dedup import deduplicated_passages, without_repeated_passages
from brewlake.llm.text_blocks import text_blocks, words_of


def strings(rows, length):
    data = {i: (t or "").encode() for i, t in rows}
    count = Counter(d[k : k + length] for d in data.values() for k in range(len(d) - length + 1))
    out = {}
    for i, d in data.items():
        gone = bytearray(len(d))
        for k in range(len(d) - length + 1):
            if count[d[k : k + length]] > 1:
                gone[k : k + length] = b"\x01" * length
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out[i] = (len(d), sum(gone), len(re.findall(b"\x01+", bytes(gone))), hashlib.sha256(kept).hexdigest())
    return out


def passages(rows, length):
    seen, out = set(), {}
    for i, t in sorted(rows):
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        gone = [False] * len(w)
        for k in range(len(w) - length + 1):
            key = tuple(w[k : k + length])
            if key in seen:
                gone[k : k + length] = [True] * length
            seen.add(key)
        out[i] = (len(w), sum(gone), hashlib.sha256(" ".join(x for x, g in zip(w, gone) if not g).encode()).hexdigest())
    return out


def rows_with_repeats():
    rng = random.Random(5)
    shared = [" ".join(f"s{rng.randrange(50)}" for _ in range(40)) for _ in range(4)]
    rows = [(90, None), (91, ""), (92, "é😀 " * 60), (93, "a" * 700), (94, "short"), (95, "x y " * 50)]
    for i in range(40):
        parts = [" ".join(f"w{rng.randrange(9)}" for _ in range(rng.randrange(30))), rng.choice(shared)[rng.randrange(60) :], str(rng.random())]
        rows.append((i, "  ".join(parts)))
    return rows + [(60, rows[8][1]), (61, rows[8][1])]


def test_strings_match_brute_force(spark):
    rows = rows_with_repeats()
    frame = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, first int")
    for length in (20, 50, 200):
        assert {r[0]: tuple(r)[1:] for r in without_repeated_strings(frame, length).collect()} == strings(rows, length)
    assert without_repeated_strings(frame.limit(0)).count() == 0


def test_passages_match_brute_force(spark):
    rows = rows_with_repeats()
    frame = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, first int")
    for length in (3, 20):
        assert {r[0]: tuple(r)[1:4] for r in without_repeated_passages(frame, length).collect()} == passages(rows, length)
    assert without_repeated_passages(frame.limit(0)).count() == 0


def test_whole_tables_match_brute_force(spark, data_root):
    folder = str(data_root / "sf0.001")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    assert {r[0]: tuple(r)[1:] for r in deduplicated_strings(spark, folder).collect()} == strings(rows, 200)
    assert {r[0]: tuple(r)[1:4] for r in deduplicated_passages(spark, folder).collect()} == passages(rows, 20)


def test_long_words_of_one_length_keep_apart():
    """Words that powers of a base, summed modulo 2^64, could not tell apart: each letter doubles into itself and the other."""
    word = "a"
    for _ in range(11):
        word += word.translate(str.maketrans("ab", "ba"))
    other = word.translate(str.maketrans("ab", "ba"))
    hashes = words_of(next(text_blocks(pa.array([f"{word} {other} {word}"])))).hashes
    assert hashes[0] == hashes[2] != hashes[1]
