"""Exact copies, near copies and repeated passages against plain versions that compare everything."""

import hashlib
import os
import re

import xxhash

from stocklens.llm import exact_copies, near_copies, passages
from stocklens.llm.components import connected
from stocklens.llm.tables import join_lookup
from tests.compare import assert_same_rows


def test_exact_copies_equal_grouping_by_text(docs, texts, no_docs):
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    found = {r["doc_id"]: r for r in exact_copies.exact_copies(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(normal):
        row, first = found[i * 3], normal.index(text) * 3
        assert (row["keep_id"], row["group_size"], row["kept"]) == (first, normal.count(text), first == i * 3)
        assert row["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert exact_copies.exact_copies(no_docs).count() == 0


def test_exact_copies_with_null_and_repeated_ids(spark):
    rows = [(None, "x"), (None, "x"), (7, "x"), (7, "x"), (None, "y")]
    found = exact_copies.exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r["doc_id"]), str(r["keep_id"]), r["kept"]) for r in found) == [
        ("7", "7", True), ("7", "7", True), ("None", "7", False), ("None", "7", False), ("None", "None", True)
    ]


def test_exact_copies_equal_reference_sql(spark, sf001):
    assert assert_same_rows(exact_copies.exact_copy_report(spark, sf001), sf001, exact_copies.REFERENCE_SQL) > 0


def plain_simhash(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_comparing_all(prints, ids, max_bits):
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= max_bits:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [ids[find(i)] for i in range(len(prints))]


def test_near_copies_equal_comparing_all_pairs(docs, texts, no_docs):
    prints = [plain_simhash(t) for t in texts]
    ids = [i * 3 for i in range(len(texts))]
    want = dict(zip(ids, zip([f"{p:016x}" for p in prints], groups_by_comparing_all(prints, ids, 4), strict=True), strict=True))
    assert {r[0]: (r[1], r[2]) for r in near_copies.near_copies(docs).collect()} == want
    assert near_copies.near_copies(no_docs).count() == 0


def test_close_prints_connect_dense_and_chained_groups(spark):
    """Made-up fingerprints: a dense cloud, a chain of steps of four bits, and lone ones."""
    cloud = [0xABCDEF0123456789 ^ (1 << i) ^ (1 << j) for i in range(0, 64, 3) for j in range(i)]
    chain = [0x5555]
    for i in range(12):
        chain.append(chain[-1] ^ (0b1111 << (16 + 4 * i)))
    prints = sorted({*cloud, *chain, *(0x9E3779B97F4A7C15 * i % 2**64 for i in range(3, 60))})
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    links = near_copies.close_prints(spark.createDataFrame([(p,) for p in signed], "print long"))
    roots = {r["node"]: r["root"] for r in connected(links).collect()}
    order = sorted(range(len(prints)), key=lambda i: signed[i])
    want = groups_by_comparing_all([prints[i] for i in order], [signed[i] for i in order], 4)
    assert [roots.get(signed[i], signed[i]) for i in order] == want


def test_lookup_of_common_and_rare_keys(spark):
    """One key holds a third of the rows; it and the rare ones all find their value, and unknown keys drop."""
    rows = spark.range(6000).selectExpr("IF(id % 3 = 0, 0, id) AS key", "id")
    lookup = rows.where("key % 7 <> 1").groupBy("key").count().selectExpr("key", "key * 2 AS value", "count AS copies")
    joined = join_lookup(rows, lookup, "key", 6000)
    want = [(k, i, 2 * k) for i in range(6000) for k in [0 if i % 3 == 0 else i] if k % 7 != 1]
    assert sorted(tuple(r) for r in joined.select("key", "id", "value").collect()) == sorted(want)


def test_groups_with_a_centre_and_a_long_chain(spark):
    """A star of 3,000 nodes, a chain of 200, and a pair."""
    edges = [(5000, i) for i in range(3000)] + [(i + 1, i) for i in range(10_000, 10_200)] + [(-1, 9999), (7, 7)]
    roots = {r["node"]: r["root"] for r in connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = {i: 0 for i in [*range(3000), 5000]} | {i: 10_000 for i in range(10_000, 10_201)} | {-1: -1, 9999: -1}
    assert roots == want


def without_repeats(texts, size=50):
    seen, kept = set(), []
    for text in texts:
        starts = range(len(text) - size + 1)
        removed = bytearray(len(text))
        for i in starts:
            if text[i : i + size] in seen:
                removed[i : i + size] = b"\1" * size
        seen.update(text[i : i + size] for i in starts)
        spans = len(re.findall(b"\1+", bytes(removed)))
        kept.append((len(text), sum(removed), spans, bytes(c for c, gone in zip(text, removed, strict=True) if not gone)))
    return kept


def test_repeated_passages_equal_looking_up_every_string(docs, texts, no_docs):
    want = without_repeats([(t or "").encode() for t in texts])
    found = {r["doc_id"]: tuple(r)[1:] for r in passages.remove_repeated_passages(docs).collect()}
    assert [found[i * 3] for i in range(len(texts))] == want
    assert sum(w[1] > 0 for w in want) > 8
    assert passages.remove_repeated_passages(no_docs).count() == 0


def test_repeated_passages_of_a_corpus(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).orderBy("doc_id").collect()
    want = without_repeats([(d["text"] or "").encode() for d in docs])
    found = {r["doc_id"]: r for r in passages.passage_report(spark, sf0001).collect()}
    for doc, (size, removed, spans, kept) in zip(docs, want, strict=True):
        row = found[doc["doc_id"]]
        assert (row["n_bytes"], row["n_removed"], row["n_spans"]) == (size, removed, spans)
        assert row["kept_sha256"] == hashlib.sha256(kept).hexdigest()
