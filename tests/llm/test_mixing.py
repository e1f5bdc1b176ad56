"""Mixing by capped water-filling against plain Python."""

import re
from collections import defaultdict

import pytest

from stocklens.llm import mixing

SCHEMA = "doc_id long, text string, source string, target string, size string, document string"


def plain_targets(sizes, weights, budget, epochs):
    """Hold sources at their cap and share the rest by weight until none is above."""
    held = {}
    while True:
        free = {s: w for s, w in weights.items() if s not in held and sizes[s]}
        left = budget - sum(held.values())
        targets = {s: left * w / sum(free.values()) for s, w in free.items()}
        over = {s for s in free if targets[s] >= epochs * sizes[s]}
        if not over:
            return {s: held.get(s, targets.get(s, 0)) for s in sizes}
        held |= {s: epochs * sizes[s] for s in over}


def words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


@pytest.fixture(scope="module")
def docs(spark):
    rows = []
    for source, count, length in [("a", 40, 7), ("b", 3, 2), ("é", 300, 11), ("z", 1, 5000), (None, 30, 4), ("B", 5, 0)]:
        rows += [(len(rows) + i, f" w{i}\t" + "x \n" * (length - 1) if length else None, source, "t", "s", "d") for i in range(count)]
    rows += [(7, "same row", "a", None, None, None)] * 9 + [(None, "no id here", "b", None, None, None)] * 4
    return spark.createDataFrame(rows, SCHEMA).repartition(6)


def test_targets_and_words_taken(docs):
    weights = mixing.weights_in_turn(docs)
    order = ["B", "a", "b", "z", "é", None]
    by_source = {r["source"]: r["weight"] for r in weights.collect()}
    assert by_source == dict(zip(order, [5, 2, 1, 5, 2, 1]))
    rows = mixing.mix_sources(docs, weights).collect()
    assert len(rows) == docs.count()
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert r["size"] == words(r["document"]["text"]) and 0 <= r["taken"] <= 2 * r["size"]
        source = r["document"]["source"]
        sizes[source] += r["size"]
        taken[source] += r["taken"]
        targets[source] = r["target"]
    assert {r["source_size"] for r in rows if r["document"]["source"] == "z"} == {5000}
    expected = plain_targets(sizes, by_source, 1.5 * sum(sizes.values()), 2)
    for source in order:
        assert targets[source] == pytest.approx(expected[source])
        # Repeated rows share the cut evenly, so each may get a part of a word too much.
        assert taken[source] == pytest.approx(expected[source], abs=9), source


def test_reruns_agree_and_seeds_differ(docs):
    weights = mixing.weights_in_turn(docs)
    first, again, other = (
        sorted((str(r["doc_id"]), r["taken"]) for r in mixing.mix_sources(d, weights, seed=s).select("document.doc_id", "taken").collect())
        for d, s in ((docs, 1), (docs.repartition(3, "text"), 1), (docs, 2))
    )
    assert first == again != other


def test_mixed_texts_hold_the_words_taken(docs):
    mix = mixing.mix_sources(docs, mixing.weights_in_turn(docs)).cache()
    found = defaultdict(int)
    for r in mixing.mixed_texts(mix).collect():
        assert r["document"]["text"].startswith(r["mixed_text"])
        found[r["document"]["source"]] += words(r["mixed_text"])
    assert found == {r["s"]: r["t"] for r in mix.groupBy("document.source").sum("taken").toDF("s", "t").collect() if r["t"]}


def test_limits(spark, docs):
    none = docs.where("false")
    assert mixing.mix_sources(none, mixing.weights_in_turn(none)).count() == 0
    weights = spark.createDataFrame([("a", 1.0), ("b", 0.0), ("unknown", 9.0)], "source string, weight double")
    rows = mixing.mix_sources(docs, weights, share=50, max_epochs=3).collect()
    for r in rows:  # only one source may take part, and the budget exceeds its cap
        assert r["taken"] == (3 * r["size"] if r["document"]["source"] == "a" else 0)
