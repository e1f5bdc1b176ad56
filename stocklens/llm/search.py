"""Ranked search of a corpus for each item of a query set.

A document's score for an item adds up, over the item's terms, the term's weight times the term's impact in the document;
rare terms weigh more, and repeats and long documents count less. All numbers are whole, so results do not depend on the
order of summation. Scores are computed as dense matrix products: tiles of items over their own compact vocabulary times
tiles of documents, in float64, which is exact while partial sums stay below 2^53.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stocklens.llm.tables import read_documents, stored

# Every byte that is no ASCII letter, digit or part of a character beyond ASCII separates terms; A-Z become lower case.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

EXACT = 2**53
MAX_IMPACT = 10**6
ITEM_TILE = 64
DOCUMENT_TILE = 1024
# Items searched for in one pass over the documents, and the bytes of their texts.
BLOCK_ITEMS = 1024
BLOCK_BYTES = 16 << 20
# Groups per item in which candidates are thinned out before the final ranking.
RANKING_GROUPS = 64


def terms(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


def _count_terms(vocabulary: dict[bytes, int]):
    """Turns documents into their number of terms and the counts of those terms that some item has."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found, counts, ends = [], [], [], [0]
            for text in batch.column("text").to_pylist():
                words = terms(text)
                known = np.array([vocabulary.get(w, -1) for w in words], np.int32)
                ids, times = np.unique(known[known >= 0], return_counts=True)
                lengths.append(len(words))
                found.append(ids)
                counts.append(times)
                ends.append(ends[-1] + len(ids))
            offsets = pa.array(ends, pa.int32())
            columns = [
                batch.column("doc_id"), pa.array(lengths, pa.int64()),
                pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(found), pa.int32())),
                pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(counts), pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_terms", "terms", "counts"])

    return count


class ItemTile:
    """Some items and the weights of their terms over the vocabulary that these items share."""

    def __init__(self, first: int, item_terms: list[np.ndarray], weights: np.ndarray):
        self.first = first
        self.vocabulary = np.unique(np.concatenate(item_terms)).astype(np.int64)
        self.weights = np.zeros((len(item_terms), len(self.vocabulary)))
        for row, ids in enumerate(item_terms):
            self.weights[row, np.searchsorted(self.vocabulary, ids)] = weights[ids]
        # Terms whose products can be added up without passing 2^53.
        self.slice = max(1, EXACT // (MAX_IMPACT * max(1, int(self.weights.max(initial=0)))))

    def scores(self, term_ids: np.ndarray, columns: np.ndarray, impacts: np.ndarray, n_documents: int) -> np.ndarray:
        """Scores of every item for every document of a tile, whose impacts come as coordinates."""
        rows = np.searchsorted(self.vocabulary, term_ids)
        rows[rows == len(self.vocabulary)] = 0
        here = self.vocabulary[rows] == term_ids if len(self.vocabulary) else np.zeros(len(rows), bool)
        dense = np.zeros((len(self.vocabulary), n_documents))
        dense[rows[here], columns[here]] = impacts[here]
        total = np.zeros((len(self.weights), n_documents), np.int64)
        for start in range(0, len(self.vocabulary), self.slice):
            part = slice(start, start + self.slice)
            total += (self.weights[:, part] @ dense[part]).astype(np.int64)
        return total


class BestDocuments:
    """The ``top`` best documents of every item so far: by score, then by id, unknown ids first."""

    def __init__(self, n_items: int, top: int):
        self.top = top
        self.least = np.ones(n_items, np.int64)  # scores below cannot enter; a score must be positive
        self.kept = [np.zeros(0, np.int64) for _ in range(4)]  # item, score, whether the id is known, id
        self.added: list[list[np.ndarray]] = []

    def add(self, first_item: int, scores: np.ndarray, known: np.ndarray, ids: np.ndarray) -> None:
        # Scores equal to the least one stay, since their ids may come first.
        items, documents = np.nonzero(scores >= self.least[first_item:first_item + len(scores), None])
        self.added.append([items + first_item, scores[items, documents], known[documents], ids[documents]])
        if sum(len(part[0]) for part in self.added) > 4 * self.top * len(self.least):
            self.settle()

    def settle(self) -> list[np.ndarray]:
        item, score, known, ids = (np.concatenate(parts) for parts in zip(self.kept, *self.added))
        order = np.lexsort((ids, known, -score, item))
        ordered = item[order]
        place = np.arange(len(order)) - np.searchsorted(ordered, ordered)
        self.kept = [column[order[place < self.top]] for column in (item, score, known, ids)]
        self.added = []
        last = order[place == self.top - 1]
        self.least[item[last]] = score[last]
        return self.kept


def _score_documents(item_terms: list[np.ndarray], weights: np.ndarray, n_documents: int, all_terms: int, top: int):
    """Turns counted documents into each task's best documents of every item."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = [ItemTile(i, item_terms[i:i + ITEM_TILE], weights) for i in range(0, len(item_terms), ITEM_TILE)]
        best = BestDocuments(len(item_terms), top)
        for batch in batches:
            for start in range(0, batch.num_rows, DOCUMENT_TILE):
                part = batch.slice(start, DOCUMENT_TILE)
                size = part.num_rows
                # Python's whole numbers: the product passes 64 bits in a large corpus.
                lengths = np.array([50 + 50 * n * n_documents // all_terms for n in part.column("n_terms").to_pylist()], np.int64)
                found = part.column("terms")
                columns = np.repeat(np.arange(size), np.asarray(found.value_lengths()))
                ids, times = np.asarray(found.flatten()).astype(np.int64), np.asarray(part.column("counts").flatten())
                impacts = 10**9 * times // (1000 * times + 20 * lengths[columns])
                doc_ids = part.column("doc_id")
                known = np.asarray(doc_ids.is_valid()).astype(np.int64)
                numbers = np.asarray(doc_ids.fill_null(0))
                for tile in tiles:
                    best.add(tile.first, tile.scores(ids, columns, impacts, size), known, numbers)
        item, points, known, numbers = best.settle()
        columns = [pa.array(item, pa.int64()), pa.array(numbers, pa.int64(), mask=known == 0), pa.array(points, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["item", "doc_id", "score"])

    return score


def _item_blocks(items: DataFrame) -> Iterator[list[tuple]]:
    """The items and the bytes of their texts, in blocks small enough for the driver and every task."""
    grouped = items.groupBy("item_id").agg(F.array_join(F.collect_set("text"), " ").cast("binary").alias("text"))
    sized = stored(grouped, "items")
    number, size = sized.agg(F.count(F.lit(1)), F.sum(F.length("text"))).first()
    blocks = max(1, -(-number // BLOCK_ITEMS), -(-(size or 0) // BLOCK_BYTES))
    for block in range(blocks):
        rows = sized.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        if rows:
            yield [(row["item_id"], bytes(row["text"])) for row in rows]


def _search_block(docs: DataFrame, items: list[tuple], item_type: str, top: int) -> DataFrame:
    spark = docs.sparkSession
    vocabulary: dict[bytes, int] = {}
    item_terms = [
        np.array([vocabulary.setdefault(term, len(vocabulary)) for term in sorted(set(terms(text)))], np.int64) for _, text in items
    ]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    counted = stored(
        texts.mapInArrow(_count_terms(vocabulary), "doc_id long, n_terms long, terms array<int>, counts array<long>"), "counted"
    ).where("n_terms > 0")
    n_documents, all_terms = counted.agg(F.count(F.lit(1)), F.sum("n_terms")).first()
    weights = np.full(len(vocabulary), math.floor(1000 * math.log(2 * n_documents + 2)), np.int64)
    for term, holders in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row a term
        weights[term] = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holders + 1)))
    scored = counted.mapInArrow(
        _score_documents(item_terms, weights, n_documents, all_terms or 1, top), "item long, doc_id long, score long"
    )
    order = [F.desc("score"), F.asc_nulls_first("doc_id")]
    group = F.pmod(F.xxhash64("doc_id"), F.lit(RANKING_GROUPS))
    for part in ([F.col("item"), group], [F.col("item")]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*part).orderBy(*order))).where(F.col("rank") <= top)
    names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(items)], f"item long, item_id {item_type}")
    return scored.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` highest-scoring documents of each item: item_id, rank (from 1), doc_id and score.

    Equal scores go by ascending doc_id, NULL first; documents with score 0 are left out. Rows with the same item_id are
    one item with the terms of all their texts. Items are searched for in blocks of bounded size, each in one pass
    over all documents, so neither the driver nor a task holds more than a block of them.
    """
    item_type = items.schema["item_id"].dataType.simpleString()
    found = docs.sparkSession.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")
    for block in _item_blocks(items):
        found = found.unionAll(_search_block(docs, block, item_type, top))
    return found


def search_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents of the corpus for each item of the benchmark."""
    return rank_documents(read_documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))
