"""Format conversations as token sequences with a loss mask.

A turn reads ``<|im_start|>role<|im_sep|>text<|im_end|>``. Role and text are encoded
apart and joined by reserved ids, which the encoding of a text never yields. In the
formatted string, a control string inside a text is escaped, so that reading a turn
back gives exactly what went in. The loss mask covers each answer and the id that ends
it; it is the prefix sum of the places where answers begin and end.
"""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm.text_blocks import list_array

TOKENIZER = "byte_bpe_50k.json"
START, SEPARATOR, END = 50257, 50258, 50259
NAMES = {START: "<|im_start|>", SEPARATOR: "<|im_sep|>", END: "<|im_end|>"}
#: The role whose texts are learnt.
ANSWERS = "assistant"
SEGMENTS = "conv_id bigint, turn bigint, ids array<int>, loss_mask array<tinyint>, formatted string"
TURNS = "conv_id bigint, turn_no bigint, start bigint, ids array<int>, loss_mask array<tinyint>, formatted string"
DIGESTS = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def escape(text: str) -> str:
    """One more backslash in each ``<|``, so that none is left; those that had some keep them apart."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
    return tokenizer


def _encode(path: str, answers: str):
    def encode(batches):
        tokenizer = _tokenizer(path)
        for batch in batches:
            roles, texts = ([escape(x or "") for x in batch.column(k).to_pylist()] for k in (2, 3))
            role_ids = {r: tokenizer.encode(r, add_special_tokens=False).ids for r in set(roles)}
            text_ids = [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            rows = [[START, *role_ids[r], SEPARATOR, *ids, END] for r, ids in zip(roles, text_ids)]
            bounds = np.concatenate([[0], np.cumsum([len(x) for x in rows])]).astype(np.int64)
            answer = np.array([r == escape(answers) for r in roles], np.int8)
            change = np.zeros(bounds[-1] + 1, np.int8)
            change[bounds[1:] - [len(x) + 1 for x in text_ids]] += answer
            change[bounds[1:]] -= answer
            yield pa.record_batch(
                [
                    batch.column(0),
                    batch.column(1),
                    list_array(np.fromiter((i for x in rows for i in x), np.int32, bounds[-1]), bounds, pa.int32()),
                    list_array(np.cumsum(change[:-1], dtype=np.int8), bounds, pa.int8()),
                    pa.array([f"{NAMES[START]}{r}{NAMES[SEPARATOR]}{t}{NAMES[END]}" for r, t in zip(roles, texts)], pa.string()),
                ],
                ["conv_id", "turn", "ids", "loss_mask", "formatted"],
            )

    return encode


def _number(batches):
    """Number the turns of each conversation and add up where each starts; rows come in order."""
    last, turn, start = None, 0, 0
    for batch in batches:
        numbers, starts = [], []
        for conv, size in zip(batch.column(0).to_pylist(), np.diff(batch.column(2).offsets.to_numpy()).tolist()):
            if conv != last:
                last, turn, start = conv, 0, 0
            numbers.append(turn)
            starts.append(start)
            turn, start = turn + 1, start + size
        yield pa.record_batch(
            [batch.column(0), pa.array(numbers, pa.int64()), pa.array(starts, pa.int64()), *batch.columns[2:]],
            ["conv_id", "turn_no", "start", "ids", "loss_mask", "formatted"],
        )


def format_conversations(
    turns: DataFrame, tokenizer: str, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", answers: str = ANSWERS
) -> DataFrame:
    """Format every turn, and place it in its conversation.

    ``tokenizer`` is the file of a byte-level tokenizer whose ids lie below START. Returns
    one row per turn, grouped and sorted by conversation within partitions: conv_id, turn_no
    (from 0), start (ids of the conversation before it), ids, loss_mask and formatted. A null
    role or text is empty. Turns with equal or null numbers are ordered by their formatted
    text, and repeated rows stay. Encoding comes before the shuffle, and a long conversation
    is read as a stream, so neither is bound to one machine's memory.
    """
    rows = turns.select(F.col(conv_id).cast("bigint").alias("conv_id"), F.col(turn).cast("bigint").alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    encoded = rows.mapInArrow(_encode(tokenizer, answers), SEGMENTS)
    return encoded.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted").mapInArrow(_number, TURNS)


def _read_back(path: str):
    def read_back(batches):
        tokenizer = _tokenizer(path)
        last, done = None, []
        state: list = []

        def close():
            if state:
                _, turns, all_text, chars, loss, formatted = state
                done.append((last, turns, all_text.hexdigest(), chars, loss.hexdigest(), formatted))

        for batch in batches:
            ids, mask = (batch.column(k).flatten().to_numpy() for k in (3, 4))
            bounds = batch.column(3).offsets.to_numpy()
            bounds = bounds - bounds[0]
            middle = np.flatnonzero(ids == SEPARATOR)
            learnt = (mask == 1) & (ids < START)
            parts = [ids[a + 1 : m] for a, m in zip(bounds[:-1], middle)] + [ids[m + 1 : b - 1] for m, b in zip(middle, bounds[1:])]
            parts += [ids[a:b][learnt[a:b]] for a, b in zip(bounds[:-1], bounds[1:])]
            read = [unescape(x) for x in tokenizer.decode_batch([x.tolist() for x in parts], skip_special_tokens=False)]
            n = batch.num_rows
            for conv, role, text, answer, formatted in zip(
                batch.column(0).to_pylist(), read[:n], read[n : 2 * n], read[2 * n :], batch.column(5).to_pylist()
            ):
                if not state or conv != last:
                    close()
                    last, state = conv, [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[1] += 1
                state[2].update(f"{role}\n{text}\n".encode())
                state[3] += len(answer)
                state[4].update(answer.encode())
                state[5] += len(formatted)
            if len(done) > 10_000:
                yield pa.record_batch([pa.array(x) for x in zip(*done)], [x.split()[0] for x in DIGESTS.split(", ")])
                done.clear()
        close()
        if done:
            yield pa.record_batch([pa.array(x) for x in zip(*done)], [x.split()[0] for x in DIGESTS.split(", ")])

    return read_back


def conversation_digests(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """Read formatted conversations back from their ids, and sum them up.

    Takes what :func:`format_conversations` returns, in its order. Returns per conversation:
    conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed of each turn),
    loss_chars and loss_sha256 (of all text under the loss mask), and formatted_chars.
    """
    return formatted.mapInArrow(_read_back(tokenizer), DIGESTS)


def conversation_summary(turns: DataFrame) -> DataFrame:
    """Format conversations with the tokenizer in the folder TOKENIZER_DIR, and read them back."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return conversation_digests(format_conversations(turns, tokenizer), tokenizer)
