"""Counting keys over the whole corpus and bringing the totals back to the documents that asked.

Documents are dealt into packs by a hash of their id. Each task counts the keys (hashes of words or of byte strings) of
the documents it reads and sends them to the bucket that owns the key. A bucket adds up the counts and answers each pack,
but only where the total differs from what the pack counted itself. A key that occurs everywhere thus costs one entry per
pack, however many documents have it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PACK_BYTES = 8_000_000
BUCKET_BYTES = 64_000_000
MIN_BUCKETS = 96
# Bytes of text whose keys are counted at a time.
SLICE_BYTES = 8_000_000

SUMMARY = -1
# Bits of a key that tell keys of one bucket apart, and the bytes that hold them. Together with the bucket they make
# over 50 bits, and more as the number of buckets grows with the corpus.
KEY_BITS = 44
KEY_BYTES = 6

Keys = tuple[np.ndarray, np.ndarray, np.ndarray]


def in_packs(docs: DataFrame) -> tuple[DataFrame, int, int]:
    """``doc_id, text, draw``, the number of packs to deal ``draw`` into, and the number of buckets for keys."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text", F.xxhash64("doc_id").alias("draw"))
    return rows, size // PACK_BYTES + 1, max(MIN_BUCKETS, size // BUCKET_BYTES)


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts as UTF-8, about ``size`` bytes at a time, each list with the number of its first row."""
    first, found, total = 0, [], 0
    for row, text in enumerate(texts.cast(pa.binary())):
        found.append(text.as_py() or b"")
        total += len(found[-1])
        if total >= size:
            yield first, found
            first, found, total = row + 1, [], 0
    if found:
        yield first, found


def cut_binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The rows of ``values`` from each start to the next as one binary value."""
    width = values.dtype.itemsize * (values.shape[1] if values.ndim > 1 else 1)
    offsets = (np.append(starts, len(values)) * width).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    )


def joined(column: pa.ChunkedArray, kind: type, width: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """All values of a binary column in one array, and how many came from each row."""
    rows = [x.as_buffer() for x in column]
    counts = np.array([x.size for x in rows], np.int64) // (np.dtype(kind).itemsize * width)
    values = np.frombuffer(b"".join(rows), kind)
    return (values.reshape(-1, width) if width > 1 else values), counts


def run_starts(*sorted_columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins."""
    if not len(sorted_columns[0]):
        return np.zeros(0, np.int64)
    changed = np.any([column[1:] != column[:-1] for column in sorted_columns], axis=0)
    return np.flatnonzero(np.concatenate(([True], changed)))


def bucket_keys(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Keys with their bucket in the upper bits; the lower ``KEY_BITS`` are what is sent."""
    low = np.uint64((1 << KEY_BITS) - 1)
    return (((keys >> np.uint64(KEY_BITS)) % np.uint64(buckets)) << np.uint64(KEY_BITS)) | (keys & low)


def corpus_totals(
    packs: DataFrame,
    keys_of: Callable[[np.ndarray, list[bytes]], Keys],
    buckets: int,
    kinds: int = 1,
    summary: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """``pack, keys, totals``: corpus-wide totals of the keys of each pack, where they differ from the pack's own.

    ``keys_of`` takes document ids and texts and returns keys (unsigned 64-bit, as ``bucket_keys`` makes them), the
    document's number in the list for each, and how often it has the key. Packs come in ``kinds``, by the remainder of
    their number; totals are kept apart by kind. Both columns of the result are binary: keys, and 32-bit totals. With
    ``summary``, each bucket adds a row for pack ``SUMMARY`` whose totals are what the function makes of all its keys and
    their totals, in 64 bits.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pack_of, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            for first, texts in slices(batch.column(2)):
                keys, owner, counts = keys_of(ids[first : first + len(texts)], texts)
                if not len(keys):
                    continue
                pack = pack_of[first + owner]
                bucket = (keys >> np.uint64(KEY_BITS)).astype(np.int64)
                # Pack numbers are small, so bucket and pack fit in one number to sort by.
                order = np.lexsort((keys, bucket * (pack.max() + 1) + pack))
                keys, pack, bucket = keys[order], pack[order], bucket[order]
                starts = run_starts(pack, keys)
                counts = np.add.reduceat(counts[order], starts).astype(np.int32)
                keys, pack, bucket = keys[starts], pack[starts], bucket[starts]
                runs = run_starts(bucket, pack)
                packs_in = np.column_stack((pack[runs], np.diff(np.append(runs, len(pack)))))
                starts = run_starts(bucket)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(bucket[starts]),
                        cut_binary(packs_in, np.searchsorted(runs, starts)),
                        cut_binary(keys.view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES], starts),
                        cut_binary(counts, starts),
                    ],
                    ["bucket", "packs", "keys", "counts"],
                )

    def answer(table: pa.Table) -> pa.Table:
        sent, _ = joined(table["keys"], np.uint8, KEY_BYTES)
        keys = np.zeros((len(sent), 8), np.uint8)
        keys[:, :KEY_BYTES] = sent
        keys = keys.view(np.uint64).ravel() | np.uint64(table["bucket"][0].as_py() << KEY_BITS)
        counts, _ = joined(table["counts"], np.int32)
        runs, _ = joined(table["packs"], np.int64, 2)
        pack = np.repeat(runs[:, 0], runs[:, 1])
        order = np.lexsort((pack, keys))
        keys, pack, counts = keys[order], pack[order], counts[order]
        starts = run_starts(keys, pack)
        counts, keys, pack = np.add.reduceat(counts, starts), keys[starts], pack[starts]
        own = np.zeros((len(keys), kinds), np.int32)
        own[np.arange(len(keys)), pack % kinds] = counts
        starts = run_starts(keys)
        sums = np.add.reduceat(own, starts)
        extra = [] if summary is None else [summary(keys[starts], sums).astype(np.int64).tobytes()]
        totals = np.repeat(sums, np.diff(np.append(starts, len(keys))), axis=0)
        differs = (totals != own).any(axis=1)
        keys, pack, totals = keys[differs], pack[differs], totals[differs].astype(np.int32)
        order = np.argsort(pack, kind="stable")
        keys, pack, totals = keys[order], pack[order], totals[order]
        starts = run_starts(pack)
        found = pa.table({"pack": pack[starts], "keys": cut_binary(keys, starts), "totals": cut_binary(totals, starts)})
        rest = {"pack": [SUMMARY] * len(extra), "keys": [b""] * len(extra), "totals": extra}
        return pa.concat_tables([found, pa.table(rest, schema=found.schema)])

    return (
        packs.mapInArrow(ask, "bucket long, packs binary, keys binary, counts binary")
        .groupBy("bucket")
        .applyInArrow(answer, "pack long, keys binary, totals binary")
    )


def look_up(keys: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key is in the sorted ``known``, and whether it is there."""
    place = np.minimum(np.searchsorted(known, keys), max(len(known) - 1, 0))
    return place, known[place] == keys if len(known) else np.zeros(len(keys), bool)
