"""Removing passages that repeat across documents.

Every byte covered by a string of ``MIN_BYTES`` that also starts in a document with a smaller id is removed.

Finding equal strings takes three steps:

1. Each string of ``MIN_BYTES`` has an anchor: the smallest hash of the ``GRAM_BYTES`` windows in it. Equal strings have
   equal anchors, so only text around anchors that occur in several documents needs a closer look.
2. Neighbouring strings with one anchor form a segment. Segments are sent to the bucket that owns the anchor; equal
   segments of a pack of documents are sent once, for the smallest id.
3. A bucket sorts its segments' suffixes and takes their Burrows-Wheeler transform. Intervals of suffixes with a common
   prefix are extended backward, breadth first: step l finds every place where the common prefix of two neighbouring
   suffixes is l long. It stops at ``MIN_BYTES``; suffixes not separated by then share a string of that length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.llm.packs import MIN_BUCKETS, PACK_BYTES, bucket_keys, corpus_totals, cut_binary, in_packs, joined, look_up, run_starts
from stocklens.llm.tables import read_documents, stored

MIN_BYTES = 50
GRAM_BYTES = 24
WINDOWS = MIN_BYTES - GRAM_BYTES + 1
# Text in the corpus per bucket of segments; a bucket's sort should fit in the processor's cache.
SEGMENT_BYTES = 3_000_000
# Bytes hashed at a time, so that intermediate arrays stay in the processor's cache.
HASHED = 1 << 16
FACTOR = 0x9E3779B97F4A7C15


def power(n: int) -> np.uint64:
    return np.uint64(pow(FACTOR, n, 1 << 64))


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM_BYTES`` bytes from each position, doubled up from 1 over 8 to 24."""
    h = text.astype(np.uint64) + np.uint64(1)
    for n in (1, 2, 4):
        h = h[:-n] * power(n) + h[n:]
    h = h[:-16] * power(16) + h[8:-8] * power(8) + h[16:]
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def sliding_least(h: np.ndarray) -> np.ndarray:
    """Minimum of each ``WINDOWS`` (27) neighbours: 16 by doubling, then two overlapping windows of 16."""
    for n in (1, 2, 4, 8):
        h = np.minimum(h[:-n], h[n:])
    return np.minimum(h[: -(WINDOWS - 16)], h[WINDOWS - 16 :])


def segments(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per segment: number of the text, first string, number of strings, and anchor."""
    sizes = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < MIN_BYTES:
        return (*(np.zeros(0, np.int64) for _ in range(3)), np.zeros(0, np.uint64))
    parts = [
        sliding_least(gram_hashes(data[i : i + HASHED + MIN_BYTES - 1]))
        for i in range(0, len(data) - MIN_BYTES + 1, HASHED)
    ]
    anchors = np.concatenate(parts)
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)[: len(anchors)]
    # Strings that would run over the end of their text are no strings.
    inside = np.arange(len(anchors)) + MIN_BYTES <= ends[owner]
    starts = run_starts(anchors, owner, inside)
    lengths = np.diff(np.append(starts, len(anchors)))
    starts, lengths = starts[inside[starts]], lengths[inside[starts]]
    text = owner[starts].astype(np.int64)
    return text, starts - (ends - sizes)[text], lengths, anchors[starts]


def document_anchors(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each anchor of each text once, and the number of the text."""
    text, _, _, anchor = segments(texts)
    order = np.lexsort((anchor, text))
    text, anchor = text[order], anchor[order]
    once = run_starts(text, anchor)
    return anchor[once], text[once]


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` sorted by the ``depth`` symbols that follow; symbols fit in 9 bits."""
    # The order of suffixes that agree so far does not matter, so the sort need not be stable.
    padded = np.append(text, np.zeros(depth, text.dtype)).astype(np.int64)
    key = np.zeros(len(text), np.int64)
    for i in range(7):
        key = (key << 9) | padded[i : i + len(text)]
    known = 7
    while True:
        order = np.argsort(key)
        if known >= depth:
            return order
        key = key[order]
        rank = np.zeros(len(text) + depth, np.int64)
        rank[order] = np.cumsum(np.concatenate(([True], key[1:] != key[:-1])))
        step = min(known, depth - known)
        key = rank[: len(text)] * (len(text) + 2) + rank[step : step + len(text)]
        known += step


def repeated_strings(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of ``text`` in order, and where an interval that shares ``length`` symbols begins.

    Symbol 0 separates texts and is never part of a shared string.
    """
    suffixes = suffix_order(text, length)
    transform = text[suffixes - 1]
    # The place in the transform of each suffix's first symbol; between two neighbours with one first symbol, their
    # common prefix is one longer than the shortest common prefix between the two places.
    places = np.argsort(transform, kind="stable").astype(np.int32)
    first = transform[places]
    apart = np.ones(len(text), bool)
    apart[1:] = (first[1:] != first[:-1]) | (first[1:] == 0)
    together = np.flatnonzero(~apart)
    upper, lower = places[together], places[together - 1]
    for _ in range(length - 1):
        if not len(together):
            break
        intervals = np.cumsum(apart, dtype=np.int32)
        split = intervals[upper] != intervals[lower]
        if not split.any():
            break
        apart[together[split]] = True
        together, upper, lower = together[~split], upper[~split], lower[~split]
    return suffixes, apart


def repeated_within(contents: list[bytes], owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each of the distinct ``contents`` holds strings that also start in one with a smaller owner.

    Runs of such strings, as number of the content, first byte and end.
    """
    if not contents:
        return (np.zeros(0, np.int64),) * 3
    sizes = np.array([len(c) + 1 for c in contents])
    text = np.frombuffer(b"\0".join(contents) + b"\0", np.uint8).astype(np.int16) + 1
    ends = np.cumsum(sizes)
    text[ends - 1] = 0
    suffixes, apart = repeated_strings(text, MIN_BYTES)
    owner = np.repeat(owners, sizes)
    # Most suffixes share no string of that length with any other.
    alone = apart & np.append(apart[1:], True)
    shared, first = suffixes[~alone], np.flatnonzero(apart[~alone])
    least = np.minimum.reduceat(owner[shared], first) if len(first) else owner[:0]
    repeated = np.zeros(len(text) + 1, bool)
    repeated[shared] = np.repeat(least, np.diff(np.append(first, len(shared)))) < owner[shared]
    begins, stops = np.flatnonzero(np.diff(np.concatenate(([False], repeated)).astype(np.int8))).reshape(-1, 2).T
    content = np.searchsorted(ends, begins, side="right")
    offset = (ends - sizes)[content]
    return content, begins - offset, stops - offset + MIN_BYTES - 1


def ordered(table: pa.Table) -> tuple[np.ndarray, list[bytes]]:
    """Ids and texts of a pack by id, so that every step numbers them alike."""
    texts = [t.as_py() or b"" for t in table["text"].cast(pa.binary())]
    ids = table["doc_id"].to_pylist()
    order = sorted(range(len(ids)), key=lambda i: (ids[i], texts[i]))
    return np.array([ids[i] for i in order], np.int64), [texts[i] for i in order]


def suspect_segments(pack: pa.Table, totals: pa.Table, buckets: int, segment_buckets: int) -> pa.Table:
    """The segments of a pack that need a closer look, by bucket.

    A segment equal to one of a smaller id in the same pack is known to be repeated: it comes with no content.
    """
    ids, texts = ordered(pack)
    text, start, length, anchor = segments(texts)
    values, counts = np.unique(document_anchors(texts)[0], return_counts=True)
    elsewhere = np.sort(joined(totals["keys"], np.uint64)[0])
    suspect = look_up(bucket_keys(anchor, buckets), elsewhere)[1] | look_up(anchor, values[counts > 1])[1]
    text, start, length, anchor = text[suspect], start[suspect], length[suspect], anchor[suspect]
    bucket = ((anchor >> np.uint64(20)) % np.uint64(segment_buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    text, start, length, anchor, bucket = text[order], start[order], length[order], anchor[order], bucket[order]
    first: dict[bytes, int] = {}
    contents, id_list = [], ids.tolist()
    for t, s, n in zip(text.tolist(), start.tolist(), (length + MIN_BYTES - 1).tolist(), strict=True):
        content = texts[t][s : s + n]
        contents.append(content if first.setdefault(content, id_list[t]) == id_list[t] else b"")
    rows = run_starts(bucket)
    # Anchor 0 stands for "known to be repeated".
    anchor = np.where([len(c) > 0 for c in contents], anchor.view(np.int64) | 1, 0)
    places = np.column_stack((ids[text], text, start, length, anchor)).astype(np.int64)
    bounds = [*rows.tolist(), len(contents)]
    blobs = [b"".join(contents[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]
    return pa.table(
        {
            "bucket": bucket[rows],
            "pack": np.full(len(rows), pack["pack"][0].as_py()),
            "places": cut_binary(places, rows),
            "contents": pa.array(blobs, pa.binary()),
        }
    )


def repeated_spans(table: pa.Table) -> pa.Table:
    """Spans of each pack's texts that are covered by repeated strings, as (text, start, end)."""
    places, rows = joined(table["places"], np.int64, 5)
    pack = np.repeat(table["pack"].to_numpy(), rows)
    data = b"".join(x.as_buffer() for x in table["contents"])
    doc, text, start, length, anchor = places.T
    known, size = anchor == 0, length + MIN_BYTES - 1
    spans = [np.column_stack((pack, text, start, start + size))[known]]
    numbers: dict[bytes, int] = {}
    asked = np.flatnonzero(~known)
    ends = np.cumsum(size[asked])
    content = np.array(
        [numbers.setdefault(data[e - n : e], len(numbers)) for e, n in zip(ends.tolist(), size[asked].tolist(), strict=True)],
        np.int64,
    )
    if len(asked):
        owners = np.full(len(numbers), np.iinfo(np.int64).max)
        np.minimum.at(owners, content, doc[asked])
        # Whoever is not the first to have a segment loses all of it; the first loses what others had before.
        later = doc[asked] > owners[content]
        whole = asked[later]
        spans.append(np.column_stack((pack[whole], text[whole], start[whole], start[whole] + size[whole])))
        asked, content = asked[~later], content[~later]
        order = np.argsort(content, kind="stable")
        asked, content = asked[order], content[order]
        # Equal strings have equal anchors, so a segment that is the only one with its anchor shares none.
        anchors = np.zeros(len(numbers), np.int64)
        anchors[content] = anchor[asked]
        _, group, forms = np.unique(anchors, return_inverse=True, return_counts=True)
        several = np.flatnonzero(forms[group] > 1)
        segments_left = list(numbers)
        number, begin, end = repeated_within([segments_left[i] for i in several.tolist()], owners[several])
        number = several[number]
        low, high = np.searchsorted(content, number), np.searchsorted(content, number, side="right")
        run = np.repeat(np.arange(len(number)), high - low)
        holder = asked[np.arange(len(run)) - np.repeat(np.cumsum(high - low) - high, high - low)]
        spans.append(np.column_stack((pack[holder], text[holder], start[holder] + begin[run], start[holder] + end[run])))
    spans = np.concatenate(spans)
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    rows = run_starts(spans[:, 0])
    return pa.table({"pack": spans[rows, 0], "spans": cut_binary(spans[:, 1:].astype(np.int32), rows)})


def remove_spans(pack: pa.Table, answers: pa.Table) -> pa.Table:
    """The remaining bytes of each text of a pack."""
    ids, texts = ordered(pack)
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes + 1)
    begins = ends - sizes - 1
    text, start, end = joined(answers["spans"], np.int32, 3)[0].reshape(-1, 3).T.astype(np.int64)
    change = np.zeros(ends[-1] + 1, np.int32)
    np.add.at(change, begins[text] + start, 1)
    np.add.at(change, begins[text] + end, -1)
    removed = np.cumsum(change)[:-1] > 0
    opened = np.cumsum(np.diff(np.concatenate(([False], removed)).astype(np.int8)) == 1)
    data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
    kept = [data[b : e - 1][~removed[b : e - 1]].tobytes() for b, e in zip(begins.tolist(), ends.tolist(), strict=True)]
    return pa.table(
        {
            "doc_id": ids,
            "n_bytes": sizes,
            "n_removed": sizes - np.array([len(k) for k in kept], np.int64),
            "n_spans": opened[ends - 1] - np.concatenate(([0], opened[ends - 1][:-1])),
            "kept": pa.array(kept, pa.binary()),
        }
    )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove from each text what is repeated from documents with smaller ids.

    Needs ``doc_id`` (a whole number, not NULL) and ``text``; other columns are ignored. NULL and empty text have no
    bytes. Rows that share an id do not count as repeats of each other. An empty table gives an empty result.

    Returns ``doc_id, n_bytes, n_removed, n_spans`` and ``kept``, the remaining bytes; these need not be valid UTF-8,
    as a passage may end within a character.
    """
    rows, n_packs, buckets = in_packs(docs)
    packs = rows.select(F.pmod("draw", F.lit(n_packs)).alias("pack"), "doc_id", "text")

    def anchor_keys(ids: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        anchor, text = document_anchors(texts)
        return bucket_keys(anchor, buckets), text, np.ones(len(text), np.int32)

    def suspect(pack: pa.Table, totals: pa.Table) -> pa.Table:
        return suspect_segments(pack, totals, buckets, max(MIN_BUCKETS, n_packs * PACK_BYTES // SEGMENT_BYTES))

    totals = stored(corpus_totals(packs, anchor_keys, buckets).select("pack", "keys"), "anchors")
    texts = packs.groupBy("pack")
    suspects = texts.cogroup(totals.groupBy("pack")).applyInArrow(
        suspect, "bucket long, pack long, places binary, contents binary"
    )
    spans = suspects.groupBy("bucket").applyInArrow(repeated_spans, "pack long, spans binary")
    return texts.cogroup(spans.groupBy("pack")).applyInArrow(
        remove_spans, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier ones, and the digest of what is left."""
    return remove_repeated_passages(read_documents(spark, folder)).selectExpr(
        "doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256) AS kept_sha256"
    )
