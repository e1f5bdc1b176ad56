"""Ranked search against a plain version that scores every document for every item."""

import math
import re
from collections import Counter

import numpy as np

from stocklens.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, top):
    """docs: (doc_id, text); items: {item_id: texts}."""
    counts = [(doc_id, Counter(plain_terms(text))) for doc_id, text in docs]
    counts = [(doc_id, count) for doc_id, count in counts if count]
    n, total = len(counts), sum(sum(count.values()) for _, count in counts)
    holders = Counter(term for _, count in counts for term in count)
    found = set()
    for item_id, texts in items.items():
        scores = []
        for doc_id, count in counts:
            m = 100 - 50 + 50 * sum(count.values()) * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holders[term] + 1))) * (10**9 * count[term] // (1000 * count[term] + 20 * m))
                for term in {t for text in texts for t in plain_terms(text)} & count.keys()
            )
            if score > 0:
                scores.append((-score, doc_id is not None, doc_id or 0, doc_id))
        found |= {(item_id, rank + 1, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:top])}
    return found


def ranking(spark, docs, items, top):
    return {tuple(r) for r in search.rank_documents(docs, spark.createDataFrame(items, "item_id long, text string, score string"), top).collect()}


def test_ranking_equals_scoring_every_document(spark, docs, texts, monkeypatch):
    items = [(i, texts[i * 3], None) for i in range(15)] + [
        (3, "and more é́ ñ", ""), (3, None, ""), (None, texts[1], "x"), (90, None, ""), (91, "...", ""), (92, "漢字 A aaa", ""), (93, texts[-1], ""),
    ]
    by_id = {}
    for item_id, text, _ in items:
        by_id.setdefault(item_id, []).append(text)
    monkeypatch.setattr(search, "BLOCK_ITEMS", 6)  # several blocks
    rows = [(i * 3, text) for i, text in enumerate(texts)]
    for top in (1, 7, 50):
        assert ranking(spark, docs, items, top) == plain_ranking(rows, by_id, top)


def test_repeated_rows_ties_and_empty_tables(spark, no_docs):
    rows = [(None, "b c"), (5, "b c"), (5, "b c"), (2, "B\x00c"), (9, "c b"), (1, "z"), (4, None), (8, "")] + [(i, "z") for i in range(10, 90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    found = sorted(ranking(spark, docs, [(1, "b", ""), (1, "b", "")], 4), key=lambda r: r[1])
    assert [(r[1], r[2]) for r in found] == [(1, None), (2, 2), (3, 5), (4, 5)]
    assert len({r[3] for r in found}) == 1
    assert ranking(spark, no_docs, [(1, "b", "")], 4) == set()
    assert search.rank_documents(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_partial_sums_stay_exact():
    weights = np.full(50, 2**40, np.int64)
    tile = search.ItemTile(0, [np.arange(50)], weights)
    assert tile.slice * search.MAX_IMPACT * 2**40 <= search.EXACT or tile.slice == 1
    impacts = np.arange(50) + 3
    scores = tile.scores(np.arange(50), np.zeros(50, np.int64), impacts, 1)
    assert scores[0, 0] == sum(2**40 * int(i) for i in impacts)
