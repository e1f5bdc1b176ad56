"""Mixing the sources of a corpus to target weights, with a limit on how often a text may repeat.

Every source's share of the mix follows its weight until the source would repeat more than ``max_epochs`` times. It is
then held there, and what it cannot take is shared among the others by weight (capped water-filling). A target of 1.4
times a source means that all its texts occur once and four tenths of its words once more. A seeded hash of each
document decides which; the document at the cut takes part with its first words, so sources meet their targets to
the word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.llm.tables import read_documents, stored
from stocklens.operators.running import running_total

WORD = r"[^\x20\x09-\x0D]+"
WORD_GAP = r"(?<=[^\x20\x09-\x0D])[\x20\x09-\x0D]+"
QUERY_WEIGHTS = (5, 2, 1)


def weights_in_turn(docs: DataFrame, weights: tuple[float, ...] = QUERY_WEIGHTS) -> DataFrame:
    """``source`` and ``weight``: the sources in code point order, NULL last, take the ``weights`` in turn."""
    sources = docs.select("source").distinct().withColumn("one", F.lit(1))
    placed = running_total(sources, [F.asc_nulls_last("source")], "one", "place")
    chosen = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    return placed.select("source", chosen.alias("weight"))


def water_level(sources: DataFrame, budget: float, max_epochs: float) -> float:
    """The level at which every source takes weight x level words, or its cap if that is less, and all take ``budget``.

    Starts with no source at its cap and raises the level until no further source reaches its cap. Each round is one
    aggregate over the sources, of which only two sums come back; there are never more rounds than sources.
    """
    cap, weight = F.col("source_size") * max_epochs, F.col("weight")
    level = 0.0
    while True:
        full = weight * F.lit(level) >= cap
        held, free = sources.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, weight))).first()
        if not free:
            return float("inf")  # the budget exceeds all caps together
        raised = max(level, (budget - (held or 0.0)) / free)
        if raised == level:
            return level
        level = raised


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Per source: its size in words and its target. Sources without a positive weight get 0."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    known = weights.where("weight > 0").withColumnRenamed("source", "weighed")
    weighed = stored(
        totals.join(known, F.col("source").eqNullSafe(F.col("weighed")), "left")
        .select("source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight")),
        "sources",
    )
    usable = weighed.where("weight > 0 and source_size > 0")
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    level = water_level(usable, share * total, max_epochs)
    cap = F.col("source_size") * F.lit(float(max_epochs))
    target = F.when(F.col("weight") > 0, F.least(cap, F.col("weight") * F.lit(level))).otherwise(0.0)
    return weighed.select("source", "source_size", target.alias("target"))


def _partly_repeated(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Adds to the targets where each source's last, partial repetition ends.

    Documents whose draw is below ``cut`` take part whole, those at the cut with ``cut_words`` words each. Repeated rows
    have equal draws and share what is left at the cut.
    """
    size, target = F.col("source_size"), F.col("target")
    epochs = F.when(size > 0, F.floor(target / size)).otherwise(0)
    plan = targets.select("source", "source_size", "target", epochs.alias("epochs"), F.round(target - epochs * size).cast("long").alias("rest"))
    summed = running_total(sizes, [F.col("draw")], "size", "upto", within=("source",))
    same = F.col("source").eqNullSafe(F.col("planned"))
    renamed = plan.withColumnRenamed("source", "planned")
    at_cut = (F.col("upto") >= F.col("rest")) & (F.col("upto") - F.col("size") < F.col("rest"))
    cuts = stored(summed.join(renamed, same).where(at_cut).groupBy("planned").agg(F.min("draw").alias("cut")), "cuts")
    draw = F.col("draw")
    ends = sizes.join(cuts, same).where(draw <= F.col("cut")).groupBy("planned", "cut").agg(
        F.sum(F.when(draw < F.col("cut"), F.col("size")).otherwise(0)).alias("below"), F.count(F.when(draw == F.col("cut"), 1)).alias("ties")
    )
    cut_words = F.ceil((F.col("rest") - F.col("below")) / F.col("ties"))
    joined = plan.join(ends, same, "left")
    return stored(joined.select("source", "source_size", "target", "epochs", "cut", cut_words.alias("cut_words")), "mix")


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.5, max_epochs: float = 2, seed: int = 0) -> DataFrame:
    """How many words of every document the mix takes.

    ``weights`` holds ``source`` and ``weight``; the mix has ``share`` times the words of ``docs``. Returns each row of
    ``docs`` as the struct ``document``, so that no column of it can clash, with ``size`` (words; 0 for a NULL text),
    ``source_size``, ``target`` and ``taken``: whole repetitions of the text and, in the last one, perhaps part of it.
    The same rows and seed give the same mix. NULL is a source like any other.
    """
    draw = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = docs.select(
        F.struct("*").alias("document"), F.col("source").alias("source"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        draw.alias("draw"),
    )
    sizes = stored(sized.select("source", "size", "draw"), "sizes")
    plan = _partly_repeated(sizes, source_targets(sizes, weights, share, max_epochs)).withColumnRenamed("source", "planned")
    size = F.col("size")
    last = F.when(F.col("draw") < F.col("cut"), size).when(F.col("draw") == F.col("cut"), F.least(size, F.col("cut_words"))).otherwise(0)
    return sized.join(plan, F.col("source").eqNullSafe(F.col("planned"))).select(
        "document", "size", "source_size", "target", (F.col("epochs") * size + last).cast("long").alias("taken")
    )


def first_words(text: Column, words: Column) -> Column:
    """The text up to its ``words``-th word; ``words`` is less than the text has."""
    rest = F.element_at(F.split(text, WORD_GAP, (words + 1).cast("int")), -1)
    return F.substring(text, F.lit(1), F.length(text) - F.length(rest))


def mixed_texts(mix: DataFrame) -> DataFrame:
    """The mixed corpus itself: one row per repetition, with ``document`` and the ``mixed_text`` that takes part."""
    text, size, taken = F.col("document.text"), F.col("size"), F.col("taken")
    times = F.when(size > 0, F.floor(taken / size)).otherwise(0)
    rest = taken - times * size
    whole = F.array_repeat(text, times.cast("int"))
    part = F.when(rest > 0, F.array(first_words(text, rest))).otherwise(F.array().cast("array<string>"))
    return mix.select("document", F.explode(F.concat(whole, part)).alias("mixed_text"))


def mixing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its size, its source's size and target, and the words that the mix takes of it."""
    docs = read_documents(spark, folder)
    mix = mix_sources(docs, weights_in_turn(docs))
    return mix.select("document.doc_id", "size", "source_size", "target", "taken")
