"""Document fingerprints from the informative part of the vocabulary (I-Match with randomised lexicons).

Terms in too many documents say nothing about a text, and terms in very few are often accidents. Only terms whose inverse
document frequency lies in a band count; copies of a text count as one document. ``LEXICONS`` randomised lexicons order
these terms by a hash and halve again and again; for each, a document is fingerprinted by the terms in the smallest subset
that it still has a part in. Halving on until one of its terms is left, that is the term with the smallest hash, which
needs no sorting and combines before the shuffle. Long and short texts are fingerprinted alike, and texts that share most
terms agree in most parts. A text with few terms in the band, such as one from a widespread template or in a rare language,
is fingerprinted by all its terms in the same way.

Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklens.llm.tables import stored

LEXICONS = 16
# Share of all documents that a term must be in. The lower bound also bounds the lexicon: with t distinct terms in an
# average document, at most t / MIN_SHARE terms can be that frequent, whatever the size of the corpus.
MIN_SHARE = 0.0005
MAX_SHARE = 0.1
# Share of all documents from which the copies of one text count as one: too few to matter for either bound.
WIDESPREAD = MIN_SHARE / 5
# Share of a text's terms that must be in the lexicon. An edit of a quarter of a text stays below it.
MIN_LISTED = 1 / 3
EVERY_TEXT = 0


def terms(text: Column) -> Column:
    """Distinct terms of a text, as hashes: lower-case runs of letters and digits."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w)))


def build_lexicon(docs: DataFrame, min_share: float = MIN_SHARE, max_share: float = MAX_SHARE) -> DataFrame:
    """The terms (column ``term``) whose share of the documents lies in the band; counts cover all of them.

    A text with so many copies that they alone could move a term into or out of the band counts as one document. There
    are at most 1 / WIDESPREAD such texts, so they are looked up where the documents lie and no other text is moved.
    """
    text = F.coalesce("text", F.lit("")).alias("text")
    copies = stored(docs.select(F.xxhash64(text).alias("copy")).groupBy("copy").count(), "copies")
    total = copies.agg(F.sum("count")).first()[0] or 0
    widespread = copies.where((F.col("count") > 1) & (F.col("count") > WIDESPREAD * total))
    n = total - (widespread.agg(F.sum(F.col("count") - 1)).first()[0] or 0)
    texts = docs.select(text, F.xxhash64(text).alias("copy"))
    known = F.broadcast(widespread.select("copy"))
    once = texts.join(known, "copy", "left_semi").dropDuplicates(["text"]).select("text")
    counted = texts.join(known, "copy", "left_anti").select("text").unionAll(once)
    counts = counted.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").count()
    return counts.where(F.col("count").between(min_share * n, max(1.0, max_share * n))).select("term")


def lexicon_prints(texts: DataFrame, lexicon: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``parts``, an array of ``LEXICONS`` hashes, for each text.

    ``keys`` name the columns that identify a row of ``texts``; if the rows are already partitioned by some of them,
    no shuffle is needed. Texts without any term (NULL, empty, blank) share one fingerprint. Rows that repeat all keys
    count as one text.
    """
    # Every text gets one more row, so that texts without any term stay.
    rows = texts.select(*keys, F.explode(F.array_append(terms(F.col("text")), F.lit(EVERY_TEXT))).alias("term"))
    marked = rows.join(F.broadcast(lexicon.withColumn("listed", F.lit(True))), "term", "left")
    draw = lambda i: F.when(F.col("term") != EVERY_TEXT, F.xxhash64("term", F.lit(i)))
    last_terms = [F.min(draw(i)).alias(f"any{i}") for i in range(LEXICONS)]
    last_terms += [F.min(F.when(F.col("listed"), draw(i))).alias(f"listed{i}") for i in range(LEXICONS)]
    gathered = marked.groupBy(*keys).agg(F.count("listed").alias("n_listed"), F.count("term").alias("n_rows"), *last_terms)
    enough = F.col("n_listed") >= MIN_LISTED * (F.col("n_rows") - 1)
    parts = [
        F.coalesce(F.when(enough, F.col(f"listed{i}")), F.col(f"any{i}"), F.xxhash64(F.lit(EVERY_TEXT), F.lit(i)))
        for i in range(LEXICONS)
    ]
    return gathered.select(*keys, F.array(*parts).alias("parts"))


def likeness(left: Column, right: Column) -> Column:
    """Share of equal parts of two fingerprints, 0 to 1."""
    return F.size(F.filter(F.zip_with(left, right, lambda a, b: a == b), lambda same: same)) / F.lit(float(LEXICONS))


def as_text(parts: Column) -> Column:
    return F.array_join(F.transform(parts, lambda p: F.lpad(F.hex(p), 16, "0")), "")
