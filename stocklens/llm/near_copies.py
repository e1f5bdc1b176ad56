"""Near-duplicate texts by SimHash.

A text's 64-bit fingerprint has a bit set if it is set in over half of the hashes of the text's word shingles. Two texts
are linked if their fingerprints differ in at most ``MAX_BITS`` bits, and everything reachable over links is one group.

At most four differing bits leave at least four of the eight bytes equal and in place. The index therefore posts every
fingerprint under each choice of four byte positions with the bytes found there: fingerprints that are close enough
share a posting, and others hardly ever do. Within a posting, shared bytes need no more counting, and the bit distance
is verified. Equal fingerprints are posted once, and a posting reports enough links to connect its members, not all
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.llm.components import connected
from stocklens.llm.tables import join_lookup, read_documents, stored

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
# Shingles whose bits are counted at a time.
COUNTED = 100_000


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text as a signed 64-bit number; 0 for a text without words."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[min(shingle_words, len(words)) - 1 :].tolist()
    first = [0, *(ends + 1).tolist()][: len(last)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(first, last, strict=True)], np.uint64)
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), COUNTED):
        part = hashes[start : start + COUNTED].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(counts * 2 > len(hashes), bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, print`` for every row."""

    @F.pandas_udf("long")
    def text_print(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(text or "", shingle_words) for text in texts], dtype="int64")

    return docs.select("doc_id", text_print("text").alias("print"))


def links_in_posting(prints: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all members of one posting that are connected by links among themselves.

    Each member reached takes along whatever is close to it and not reached yet, so a dense group costs little more
    than one pass.
    """
    links = []
    while len(prints) > 1:
        reached, prints = [prints[0]], prints[1:]
        while reached and len(prints):
            member = reached.pop()
            near = np.bitwise_count(prints ^ member) <= max_bits
            if near.any():
                links.append((np.full(near.sum(), member), prints[near]))
                reached.extend(prints[near])
                prints = prints[~near]
    return links


def close_prints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints (column ``print``) that connect all that are close enough."""
    kept_bytes = 8 - max_bits
    masks = [sum(0xFF << (8 * i) for i in chosen) for chosen in combinations(range(8), kept_bytes)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    keys = [F.xxhash64(F.col("print").bitwiseAND(F.lit(mask)), F.lit(i)) for i, mask in enumerate(signed)]

    def linked(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        sizes = np.diff(np.append(starts, len(keys)))
        pairs = starts[sizes == 2]
        near = np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= max_bits
        found = [(values[pairs][near], values[pairs + 1][near])]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
            found += links_in_posting(values[start : start + size], max_bits)
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(side)) for side in zip(*found, strict=True)], ["a", "b"])

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            keys, values = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            if not len(keys):
                continue
            last = np.searchsorted(keys, keys[-1])
            if last or (waiting and waiting[-1][0][-1] != keys[0]):
                waiting.append((keys[:last], values[:last]))
                yield linked(*(np.concatenate(side) for side in zip(*waiting, strict=True)))
                waiting = []
            waiting.append((keys[last:], values[last:]))
        if waiting:
            yield linked(*(np.concatenate(side) for side in zip(*waiting, strict=True)))

    return (
        prints.select(F.explode(F.array(*keys)).alias("posting"), "print")
        .repartition("posting")
        .sortWithinPartitions("posting")
        .mapInArrow(postings, "a long, b long")
        .distinct()
    )


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per row of ``docs``: its fingerprint and the smallest ``doc_id`` of its group of near copies.

    Needs ``doc_id`` and ``text``; other columns are ignored. A text with fewer words than a shingle is one shingle.
    NULL, empty and blank texts have fingerprint zero and are linked like any other. Repeated rows share a group, and
    an empty table gives an empty result.

    Returns ``doc_id, fingerprint`` (16 hexadecimal digits) and ``component_id``.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    owners = prints.groupBy("print").agg(F.min("doc_id").alias("owner"), F.count("*").alias("copies"))
    roots = connected(close_prints(owners.select("print"), max_bits))
    # Groups are worked out for distinct fingerprints; documents only look theirs up at the end.
    groups = stored(
        owners.join(roots, owners["print"] == roots["node"], "left").select("print", "owner", "copies", F.coalesce("root", "print").alias("root")),
        "print-groups",
    )
    smallest = groups.groupBy("root").agg(F.min("owner").alias("component_id"), F.count("*").alias("copies"))
    known = stored(join_lookup(groups, smallest, "root", groups.count()).select("print", "component_id", "copies"), "print-components")
    return join_lookup(prints, known, "print", prints.count()).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_copy_report(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and group of every document."""
    return near_copies(read_documents(spark, folder))
