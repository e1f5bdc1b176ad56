"""Encoding, packing and sharding: every token and row is accounted for."""

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stocklens.llm import merges, packing, shards


def definition(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def test_automaton_encodes_like_the_tokenizer(docs, texts, no_docs):
    rules = definition("word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(rules)
    found = {r["doc_id"]: r for r in merges.encode_documents(docs, rules).collect()}
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i * 3]["ids"], "<u4").tolist() == ids
        assert found[i * 3]["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)
    assert merges.encode_documents(no_docs, rules).count() == 0


def test_encoding_report_digests(spark, sf0001):
    tokenizer = Tokenizer.from_str(definition("word_bpe_49k.json"))
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    for row in merges.encoding_report(spark, sf0001).collect():
        ids = tokenizer.encode(texts[row["doc_id"]], add_special_tokens=False).ids
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()


def test_packing_keeps_every_token_once(docs, texts, no_docs):
    rules = packing.tokenizer_definition()
    tokenizer = Tokenizer.from_str(rules)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packing.pack_documents(docs, rules).collect():
        assert zlib.crc32(row["ids"]) == row["ids_crc32"] and len(row["ids"]) == 4 * row["length"]
        pieces[row["doc_id"]].append(row)
        sequences[row["sequence_id"]].append(row)
    for i, text in enumerate(texts):
        own = sorted(pieces[i * 3], key=lambda r: r["start"])
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist() == ids
        assert {r["doc_tokens"] for r in own} == {len(ids)}
    short = 0
    for rows in sequences.values():
        rows.sort(key=lambda r: r["offset"])
        ends = np.cumsum([r["length"] for r in rows])
        assert [r["offset"] for r in rows] == [0, *ends[:-1]]
        assert ends[-1] <= packing.SEQUENCE_TOKENS
        short += ends[-1] < packing.SEQUENCE_TOKENS
    assert short <= 8  # at most one for each partition
    assert packing.pack_documents(no_docs, rules).count() == 0


def test_hilbert_curve_visits_neighbours_in_turn():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = packing.hilbert_key(cells, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_even_numbered_without_gaps_and_grow_in_one_place(spark, docs, texts, no_docs):
    many = spark.range(40_000).selectExpr("id * 7 AS doc_id", "repeat('x', int(id % 50)) AS text")
    rows = shards.assign_shards(many).toPandas()
    counts = rows.groupby("shard").size()
    assert len(counts) == 40 and counts.min() > 800 and counts.max() < 1200
    assert (rows.sort_values(["shard", "slot"]).groupby("shard").cumcount() == rows.sort_values(["shard", "slot"])["slot"]).all()
    moved = rows[rows["shard"] != rows["grown_shard"]]
    assert set(moved["grown_shard"]) == {40} and 800 < len(moved) < 1200
    for row in shards.assign_shards(docs).collect():
        text = (texts[row["doc_id"] // 3] or "").encode()
        assert (row["size"], row["text_crc32"]) == (len(text) + 16, zlib.crc32(text))
    assert shards.assign_shards(no_docs).count() == 0


def test_descent_equals_a_plain_one(spark):
    """Every node's draw is written out, and a loop follows the smallest from the root down."""
    tree = {0: {0: {0: 1.0, 1: 3.0}, 1: {2: 2.0}}, 5: {7: {3: 1.0, 4: 0.5, 6: 1.0}}}
    weights = {("shard", s): w for racks in tree.values() for below in racks.values() for s, w in below.items()}
    weights |= {("rack", r): sum(below.values()) for racks in tree.values() for r, below in racks.items()}
    weights |= {("region", g): sum(weights["rack", r] for r in racks) for g, racks in tree.items()}
    keys = spark.range(4000).union(spark.sql("SELECT CAST(NULL AS LONG)"))
    draws = [shards.weighted_draw(F.col("id"), level, n, w).alias(f"{level}{n}") for (level, n), w in weights.items()]
    rows = shards.choose_shard(keys.select("id", *draws), "id", tree, "found").collect()
    for row in rows:
        region = min(tree, key=lambda n: row[f"region{n}"])
        rack = min(tree[region], key=lambda n: row[f"rack{n}"])
        assert row["found"] == min(tree[region][rack], key=lambda n: row[f"shard{n}"])
    for shard, weight in ((s, w) for (level, s), w in weights.items() if level == "shard"):
        assert abs(sum(r["found"] == shard for r in rows) / 4001 - weight / 8.5) < 0.03


def test_shards_added_one_by_one_take_rows_only_into_themselves(spark):
    rows = spark.range(3000)
    for count in (40, 41, 42, 43):
        rows = shards.choose_shard(rows, "id", shards.even_tree(count), f"of_{count}")
    for row in rows.collect():
        for count in (41, 42, 43):
            assert row[f"of_{count}"] in (row[f"of_{count - 1}"], count - 1)


def test_repeated_and_missing_ids_share_a_shard(spark):
    rows = spark.createDataFrame([(7, "a"), (7, "b"), (7, "b"), (None, "a"), (None, None)], "doc_id long, text string")
    found = shards.assign_shards(rows).collect()
    assert len(found) == 5 and len({(r["doc_id"], r["shard"]) for r in found}) == 2
    assert len({(r["shard"], r["slot"]) for r in found}) == 5
