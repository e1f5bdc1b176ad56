"""Packing documents into fixed-length token sequences so that neighbours in a sequence resemble each other.

Each document's tokens are hashed into a count vector, which is projected to three coordinates. Documents are then
range-sorted by their place on a Hilbert curve through that space and laid end to end; every partition cuts its stretch
of the curve into sequences. Only the last sequence of a partition is not full.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.llm.merges import BYTE_SYMBOLS
from stocklens.llm.tables import read_documents, stored

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
VECTOR_SIZE = 256
AXES = ["x", "y", "z"]
BITS = 10
# How byte-level tokenizers split a text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def byte_level_encoding(definition: str) -> tiktoken.Encoding:
    """The encoder of a worker process for a byte-level tokenizer file whose merges are numbered in their order.

    It gives the same ids as the tokenizers library, in about a fifth of the time. The marks of special tokens are
    recognised in texts, as they are there.
    """
    rules = json.loads(definition)
    special = {x["content"]: x["id"] for x in rules["added_tokens"]}
    byte_of = {BYTE_SYMBOLS.get(b, chr(b)): b for b in range(256)}
    ranks = {bytes(byte_of[c] for c in t): i for t, i in rules["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=1)
def projection() -> np.ndarray:
    """A fixed random direction in the count vectors' space for each axis."""
    return np.random.default_rng(7).standard_normal((VECTOR_SIZE, len(AXES)))


def coordinates(ids: np.ndarray) -> np.ndarray:
    """The projected count vector of a document; counts are damped, and the length of the text has no say."""
    slots = (ids * np.uint32(2654435761)) >> np.uint32(24)
    counts = np.sqrt(np.bincount(slots, minlength=VECTOR_SIZE))
    return counts @ projection() / np.linalg.norm(counts)


def tokenized(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id, x, y, z, ids``: the ids of each text and the end mark, as little-endian 32-bit integers."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level_encoding(definition)
        for batch in batches:
            for start in range(0, len(batch), 128):
                part = batch.slice(start, 128)
                found = [encoding.encode_to_numpy(text or "", allowed_special="all") for text in part.column(1).to_pylist()]
                ids = [np.append(x, np.uint32(END_OF_DOCUMENT)) for x in found]
                places = np.array([coordinates(x) for x in ids])
                columns = [part.column(0), *map(pa.array, places.T), pa.array([x.tobytes() for x in ids], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *AXES, "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, x double, y double, z double, ids binary")


def hilbert_key(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of integer ``cells`` (one row per point, ``bits`` bits per axis)."""
    axes = [cells[:, i].astype(np.int64) for i in range(cells.shape[1])]
    bit = 1 << (bits - 1)
    while bit > 1:
        low = bit - 1
        for i in range(len(axes)):
            upper = (axes[i] & bit) > 0
            swap = np.where(upper, 0, (axes[0] ^ axes[i]) & low)
            axes[0] = np.where(upper, axes[0] ^ low, axes[0]) ^ swap
            if i:
                axes[i] = axes[i] ^ swap
        bit >>= 1
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros_like(axes[0])
    bit = 1 << (bits - 1)
    while bit > 1:
        turn = np.where(axes[-1] & bit, turn ^ (bit - 1), turn)
        bit >>= 1
    key = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = (key << 1) | (((axis ^ turn) >> level) & 1)
    return key


def along_curve(tokens: DataFrame) -> DataFrame:
    """Add ``place``: the document's Hilbert key, with a hash of its id below it so that equal texts can be split."""
    stats = [f(a).alias(f"{n}_{a}") for a in AXES for n, f in (("mean", F.mean), ("spread", F.stddev_pop))]
    row = tokens.agg(*stats).first()
    mean = np.array([row[f"mean_{a}"] or 0.0 for a in AXES])
    spread = np.array([row[f"spread_{a}"] or 1.0 for a in AXES])

    @F.pandas_udf("long")
    def key(x: pd.Series, y: pd.Series, z: pd.Series) -> pd.Series:
        scaled = (np.column_stack([x, y, z]) - mean) / spread
        cells = np.clip((scaled + 3) / 6 * 2**BITS, 0, 2**BITS - 1)
        return pd.Series(hilbert_key(cells.astype(np.int64)))

    tie = F.xxhash64("doc_id").bitwiseAND(F.lit(2**32 - 1))
    return tokens.withColumn("place", F.shiftleft(key(*AXES), 32).bitwiseOR(tie))


def cut_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lay the documents of a partition end to end and cut them into sequences."""
    sequence, filled = TaskContext.get().partitionId() << 32, 0
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
    for batch in batches:
        rows, pieces = [], []
        for i, raw in enumerate(batch.column(1)):
            ids = raw.as_buffer()
            total, start = ids.size // 4, 0
            while start < total:
                length = min(SEQUENCE_TOKENS - filled, total - start)
                piece = ids.slice(start * 4, length * 4)
                rows.append((i, start, length, zlib.crc32(piece), total, sequence, filled))
                pieces.append(piece)
                start += length
                filled += length
                if filled == SEQUENCE_TOKENS:
                    sequence, filled = sequence + 1, 0
        if rows:
            owner, *numbers = np.array(rows, np.int64).T
            ids = pa.array([p.to_pybytes() for p in pieces], pa.binary())
            columns = [batch.column(0).take(pa.array(owner)), *map(pa.array, numbers), ids]
            yield pa.RecordBatch.from_arrays(columns, names)


def pack_documents(docs: DataFrame, definition: str) -> DataFrame:
    """Pack all texts into sequences of at most ``SEQUENCE_TOKENS`` tokens.

    Needs ``doc_id`` and ``text``; other columns are ignored. ``definition`` is the content of a tokenizer's JSON
    file. NULL and empty text are the end mark alone. Documents of any length are cut freely, so each token lies in
    exactly one piece; repeated rows are packed like any others, and an empty table gives an empty result.

    Returns one row per piece: ``doc_id``, ``start`` in its document, ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence, and the ``ids`` themselves (little-endian 32-bit).
    """
    tokens = stored(tokenized(docs, definition), "tokens")
    kind = tokens.schema["doc_id"].dataType.simpleString()
    return (
        along_curve(tokens)
        .select("doc_id", "ids", "place")
        .repartitionByRange("place", "doc_id")
        .sortWithinPartitions("place", "doc_id")
        .select("doc_id", "ids")
        .mapInArrow(
            cut_sequences,
            f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
            "ids binary",
        )
    )


def tokenizer_definition(tokenizer_dir: str | None = None) -> str:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def packing_report(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed sequences."""
    return pack_documents(read_documents(spark, folder), tokenizer_definition(tokenizer_dir)).drop("ids")
