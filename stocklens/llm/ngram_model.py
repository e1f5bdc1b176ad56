"""Scoring texts with an interpolated word n-gram model.

The probability of a word mixes three estimates: its share of all words that follow the previous word, its share of all
words, and an equal share for every word. How far the first can be trusted depends on how often the previous word was
seen, so contexts are put into buckets by frequency and each bucket has its own mixture weights. The weights are learned
by expectation-maximisation on a fold of the training documents, with estimates from which that fold's counts have been
deleted. Scores then use the counts of all training documents.

Counts cover every word and every pair of neighbouring words of the corpus. Documents are dealt into packs; a pack sends
each of its words and pairs once to the bucket that owns it, and the bucket answers in the same order, so that keys
travel one way only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.llm.packs import KEY_BITS, MIN_BUCKETS, SUMMARY, bucket_keys, in_packs, run_starts
from stocklens.llm.tables import read_documents, stored

FOLDS = 10
# Kinds of documents: held out from learning, held out for the weights only, and the rest.
HELD_OUT, WEIGHTS, REST = range(3)
KINDS = 3
# Contexts are put into buckets by the power of two of their count.
BUCKETS = 40
# Estimates are grouped for learning by their logarithm, in steps of 1 / PRECISION of a power of two.
PRECISION = 4
ROUNDS = 50
PRIOR = 0.1
NONE = -1
# Bytes hashed at a time, so that intermediate arrays stay in the processor's cache.
HASHED = 1 << 17

END = np.uint64(0xD1B54A32D192ED02)
MIX = np.uint64(0x9E3779B97F4A7C15)
ONE = np.uint64(1)
WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
BYTES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + ONE
BYTES[WHITE] = 0


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every token, and the number of tokens of each text: its lower-cased words, then its end."""
    data = np.frombuffer(b" " + b"".join([t.lower() + b" " for t in texts]), np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts])
    white = WHITE[data]
    starts = np.flatnonzero(white[:-1] & ~white[1:]) + 1
    hashes = np.zeros(0, np.uint64)
    if len(starts):
        sizes = np.diff(np.append(starts, len(data)))
        inside = np.arange(starts[0], len(data)) - np.repeat(starts, sizes)
        powers = np.full(sizes.max(), MIX, np.uint64).cumprod()
        hashes = mixed(np.add.reduceat(BYTES[data[starts[0] :]] * powers[inside], starts - starts[0]))
    words = np.diff(np.searchsorted(starts, ends, side="right"), prepend=0)
    found = np.full(len(hashes) + len(texts), END)
    found[np.arange(len(hashes)) + np.repeat(np.arange(len(texts)), words)] = hashes
    return found, words + 1


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every token."""
    parts = np.flatnonzero(np.diff(np.cumsum([len(t) for t in texts]) // HASHED, prepend=-1)).tolist()
    found = [hashed_words(texts[a:b]) for a, b in zip(parts, [*parts[1:], len(texts)], strict=True)]
    hashes, sizes = (np.concatenate(x) for x in zip(*found, strict=True))
    return hashes, np.repeat(np.arange(len(texts)), sizes)


def keys_of(found: np.ndarray, buckets: int) -> np.ndarray:
    """Keys of the tokens (even), then of each token after the one before it (odd). The end of a text comes before the
    first word of the next one, which makes it the context of every first word."""
    pairs = mixed(np.concatenate(([END], found[:-1])) * MIX + found)
    return bucket_keys(np.concatenate((found & ~ONE, pairs | ONE)), buckets)


def kind_of(doc_id: Column) -> Column:
    return F.least(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS, F.lit(REST))


def is_held_out(doc_id: int) -> bool:
    return crc32(str(doc_id).encode()) % FOLDS == HELD_OUT


def packed(numbers: np.ndarray) -> bytes:
    """Rows of 64-bit numbers, compressed: all lowest bytes first, so that the empty upper bytes take no room."""
    planes = np.ascontiguousarray(numbers, np.int64).view(np.uint8).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpacked(data: bytes, width: int) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8 * width, -1).T).view(np.int64)


def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each pack in a batch, with the pack's ids and texts compressed."""
    for batch in batches:
        order = np.argsort(batch.column(0).to_numpy(), kind="stable")
        batch = batch.take(pa.array(order))
        pack = batch.column(0).to_numpy()
        starts = run_starts(pack)
        rows = []
        for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(pack)], strict=False):
            sink = pa.BufferOutputStream()
            part = batch.slice(a, b - a).select(["doc_id", "text"])
            with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(part)
            rows.append(sink.getvalue().to_pybytes())
        yield pa.RecordBatch.from_arrays([pa.array(pack[starts]), pa.array(rows, pa.binary())], ["pack", "texts"])


def pack_tokens(pack: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of a pack's texts, and hash and text number of every token."""
    parts = pa.concat_tables([pa.ipc.open_stream(x.as_buffer()).read_all() for x in pack["texts"]])
    return parts["doc_id"].to_numpy(), *tokens([t.as_py() or b"" for t in parts["text"].cast(pa.binary())])


def ask(pack: pa.Table, buckets: int) -> pa.Table:
    """Each word and pair of a pack once with its count, by bucket and in order; of keys, only the gaps are sent."""
    keys = np.sort(keys_of(pack_tokens(pack)[1], buckets))
    starts = run_starts(keys)
    counts, keys = np.diff(np.append(starts, len(keys))), keys[starts].view(np.int64)
    bucket = keys >> KEY_BITS
    rows = run_starts(bucket)
    gaps = np.diff(keys, prepend=0)
    gaps[rows] = keys[rows] & ((1 << KEY_BITS) - 1)
    asked = [packed(x) for x in np.split(np.column_stack((gaps, counts)), rows[1:])]
    number = np.full(len(rows), pack["pack"][0].as_py())
    return pa.table({"bucket": bucket[rows], "pack": number, "asked": pa.array(asked, pa.binary())})


def answer(table: pa.Table) -> pa.Table:
    """For each pack, how often the others have its keys: in the fold for the weights, and in the rest.

    One more row, for pack ``SUMMARY``, has the number of tokens in both and of distinct words.
    """
    asked = [unpacked(x.as_py(), 2) for x in table["asked"]]
    sizes = [len(x) for x in asked]
    keys = np.concatenate([x[:, 0].cumsum() for x in asked])
    kind = np.repeat(table["pack"].to_numpy() % KINDS, sizes)
    own = np.concatenate([x[:, 1] for x in asked])[:, None] * (kind[:, None] == (WEIGHTS, REST))
    order = np.argsort(keys)
    keys = keys[order]
    starts = run_starts(keys)
    sums = np.add.reduceat(own[order], starts)
    others = -own
    others[order] += np.repeat(sums, np.diff(np.append(starts, len(keys))), axis=0)
    words = sums[keys[starts] & 1 == 0]
    summary = np.array([[*words.sum(axis=0), words.any(axis=1).sum()]])
    totals = [packed(x) for x in [*np.split(others, np.cumsum(sizes)[:-1]), summary]]
    bucket = np.full(len(totals), table["bucket"][0].as_py())
    return pa.table({"pack": [*table["pack"].to_pylist(), SUMMARY], "bucket": bucket, "totals": pa.array(totals, pa.binary())})


def counted(pack: pa.Table, answers: pa.Table, buckets: int) -> tuple[np.ndarray, ...]:
    """Ids, text number per token, and the corpus-wide counts of each token, of its pair and of its context, in the fold
    for the weights and in the rest."""
    ids, found, owner = pack_tokens(pack)
    _, place, own = np.unique(keys_of(found, buckets), return_inverse=True, return_counts=True)
    in_order = np.argsort(answers["bucket"].to_numpy())
    totals = np.concatenate([unpacked(x.as_py(), 2) for x in answers["totals"].take(pa.array(in_order))])
    totals += own[:, None] * (pack["pack"][0].as_py() % KINDS == np.array([WEIGHTS, REST]))
    single, pair = totals[place[: len(found)]], totals[place[len(found) :]]
    return ids, owner, single, pair, np.concatenate((single[found == END][:1], single[:-1]))


def learn_weights(estimates: np.ndarray, bucket: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Mixture weights per bucket by expectation-maximisation: one row of ``estimates`` for ``count`` equal events.

    Each bucket is held to a little of the mixture of all buckets, so that buckets without events are defined too.
    """
    n = estimates.shape[1]

    def maximise(weights: np.ndarray, rows: np.ndarray, prior: np.ndarray) -> np.ndarray:
        for _ in range(ROUNDS):
            parts = estimates * weights[rows]
            parts *= (count / parts.sum(axis=1))[:, None]
            new = np.column_stack([np.bincount(rows, p, len(weights)) for p in parts.T]) + prior
            weights = new / new.sum(axis=1, keepdims=True)
        return weights

    overall = maximise(np.full((1, n), 1 / n), np.zeros(len(count), np.int64), np.full((1, n), 1e-3))
    return maximise(np.repeat(overall, BUCKETS, axis=0), bucket, overall)


def bucket_of(count: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(count + 1), BUCKETS - 1).astype(np.int64)


def steps(share: np.ndarray) -> np.ndarray:
    """How small a share is, in steps."""
    return np.where(share > 0, np.rint(-np.log2(np.where(share > 0, share, 1)) * PRECISION), NONE).astype(np.int64)


def from_steps(step: np.ndarray) -> np.ndarray:
    return np.where(step == NONE, 0.0, np.exp2(-step / PRECISION))


def score_documents(docs: DataFrame) -> DataFrame:
    """Log10 probability of every text under a model learned from all documents but one fold in ten.

    Needs ``doc_id`` (a whole number, not NULL) and ``text``; other columns are ignored. The fold follows from the id.
    NULL, empty and blank texts are a text's end alone. Repeated rows count as often as they occur. An empty table gives
    an empty result.

    Returns ``doc_id, held_out, n_tokens, n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (word
    frequencies alone, with additive smoothing) and ``score``.
    """
    rows, n_packs, _ = in_packs(docs)
    # A bucket gets about as many words and pairs as a pack has.
    buckets = max(MIN_BUCKETS, n_packs)
    kind = kind_of(F.col("doc_id"))
    # The two small kinds have a tenth of the documents each.
    of_kind = F.when(kind == REST, n_packs).otherwise(n_packs // FOLDS + 1)
    dealt = rows.select((F.pmod("draw", of_kind) * KINDS + kind).alias("pack"), "doc_id", "text")

    def packs(chosen: DataFrame) -> DataFrame:
        return chosen.mapInArrow(bundle, "pack long, texts binary")

    answers = stored(
        packs(dealt)
        .groupBy("pack")
        .applyInArrow(lambda pack: ask(pack, buckets), "bucket long, pack long, asked binary")
        .groupBy("bucket")
        .applyInArrow(answer, "pack long, bucket long, totals binary"),
        "word-counts",
    )
    summaries = [unpacked(r[0], 3)[0] for r in answers.where(F.col("pack") == SUMMARY).select("totals").collect()]
    fold, rest, distinct = np.sum(summaries, axis=0).tolist() if summaries else (0, 0, 0)
    answers = answers.where(F.col("pack") != SUMMARY)

    def with_counts(chosen: Column, finish: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        texts, counts = packs(dealt.where(chosen)), answers.where(chosen)
        return texts.groupBy("pack").cogroup(counts.groupBy("pack")).applyInArrow(finish, schema)

    def deleted_estimates(pack: pa.Table, found: pa.Table) -> pa.Table:
        _, _, single, pair, context = (x if x.ndim < 2 else x[:, 1] for x in counted(pack, found, buckets))
        events = np.column_stack(
            (bucket_of(context), steps(single / max(rest, 1)), steps(pair / np.maximum(context, 1)))
        )
        groups, number = np.unique(events, axis=0, return_counts=True)
        return pa.table(dict(zip(["bucket", "one", "two", "tokens"], [*groups.T, number], strict=True)))

    in_fold = F.col("pack") % KINDS == WEIGHTS
    groups = (
        with_counts(in_fold, deleted_estimates, "bucket long, one long, two long, tokens long")
        .groupBy("bucket", "one", "two")
        .agg(F.sum("tokens"))
        .collect()  # bounded by the number of buckets and steps
    )
    bucket, one, two, number = np.array(groups, np.int64).reshape(-1, 4).T
    equal = 1 / (distinct + 1)
    weights = learn_weights(np.column_stack((np.full(len(one), equal), from_steps(one), from_steps(two))), bucket, number)

    def score(pack: pa.Table, found: pa.Table) -> pa.Table:
        ids, owner, single, pair, context = (x if x.ndim < 2 else x.sum(axis=1) for x in counted(pack, found, buckets))
        chosen = weights[bucket_of(context)]
        likely = chosen[:, 0] * equal + chosen[:, 1] * single / max(fold + rest, 1) + chosen[:, 2] * pair / np.maximum(context, 1)
        base = np.log10((single + PRIOR) / (fold + rest + PRIOR * (distinct + 1)))
        per_text = lambda values: np.bincount(owner, values, len(ids))
        return pa.table(
            {
                "doc_id": ids,
                "held_out": [is_held_out(i) for i in ids],
                "n_tokens": np.bincount(owner, minlength=len(ids)),
                "n_known": per_text(single > 0).astype(np.int64),
                "train_tokens": np.full(len(ids), fold + rest),
                "base_score": per_text(base),
                "score": per_text(np.log10(likely)),
            }
        )

    return with_counts(
        F.lit(True),
        score,
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def score_report(spark: SparkSession, folder: str) -> DataFrame:
    """The score of every document."""
    return score_documents(read_documents(spark, folder))
