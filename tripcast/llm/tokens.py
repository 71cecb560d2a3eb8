"""Byte-level BPE encoding and decoding with a local rank file.

The rank file is read on the driver and travels with the task, so executors
need no copy of it. Texts are cut where a run of white space begins after
another character: no match of the split pattern crosses such a place, nor does
one look beyond it, so the parts encode as the whole would.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pattern that splits a text before merging: contractions, letters, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters that \s stands for in that pattern.
WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# Characters encoded at a time, and the length from which a run of white space is merged
# by itself: the pattern's look-ahead backtracks through such a run and would overflow.
PART = 100_000
BOUNDARY = re.compile(f"(?<=[^{WHITE}])(?=[{WHITE}])")
LONG_SPACE = re.compile(f"[{WHITE}]{{10000,}}")
# Rows per Arrow batch that leaves a task.
ROWS = 500


def read_ranks(path: str) -> bytes:
    """The rank file's content: a base64 token and its rank on each line."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    table = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def parts(text: str) -> Iterator[str]:
    """``text`` in pieces of about ``PART`` characters, cut at safe boundaries only."""
    start = 0
    while len(text) - start > PART:
        cut = BOUNDARY.search(text, start + PART)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(coder: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a whole text, without special tokens."""
    ids: list[int] = []
    for part in parts(text):
        done = 0
        for run in LONG_SPACE.finditer(part):
            # Before another character the run's last sign is matched with or before that character.
            end = run.end() - (run.end() < len(part))
            ids += coder.encode_ordinary(part[done : run.start()])
            ids += coder._encode_single_piece(part[run.start() : end])
            done = end
        ids += coder.encode_ordinary(part[done:])
    return ids


def encode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``(doc_id, ids)``: the token ids of every text; null and empty texts have none."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(ranks)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                piece = batch.slice(start, ROWS)
                ids = [np.array(encode_text(coder, t.as_py() or ""), np.int32) for t in piece.column(1)]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([piece.column(0), lists], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, ids array<int>")


def decode(ids: Column, ranks: bytes) -> Column:
    """The bytes that a column of token ids stands for, which need not be valid text."""

    @F.arrow_udf("binary")
    def to_bytes(column: pa.Array) -> pa.Array:
        coder = encoding(ranks)
        return pa.array([None if x is None else coder.decode_bytes(x.values.to_numpy().tolist()) for x in column], pa.binary())

    return to_bytes(ids)


def encode_and_decode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``(doc_id, ids, decoded)``: the token ids and the bytes they decode to, equal to the text's."""
    return encode(docs, ranks).withColumn("decoded", decode(F.col("ids"), ranks))
