"""Products that leave stock together, and products registered under several codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklens.functions.numeric import square
from stocklens.operators.policy import days_of_lead, whole_reorder_point
from stocklens.sources.snapshot import stored

# A document with more products than this is paired in several parts.
PRODUCTS_PER_PART = 1000
# Pairs that one task counts at a time. A few bytes of a document stand for many pairs, so the size of its rows is no guide.
PAIRS_PER_TASK = 1_000_000
COUNT = "decimal(18,0)"

ACCENTED = "áàâãéêíóôõúüç"
PLAIN = "aaaaeeiooouuc"


def issued_together(weighted: DataFrame, min_documents: int = 5, products_per_part: int = PRODUCTS_PER_PART) -> DataFrame:
    """Pairs of products found on the same documents more often than chance explains.

    A product counts once per document, whatever its quantity. Products on fewer than ``min_documents`` documents cannot
    be in a pair and drop out before documents are paired with themselves. In a very long document, each part of the
    products meets all of them, so that no task pairs a whole one alone. Pair counts combine before they shuffle; there are
    as many tasks as the number of pairs asks for, so that the counts of each stay small.
    """
    baskets = stored(weighted.select("issue_id", "code").distinct(), "baskets")
    size = F.col("products").cast("double")
    documents, met = baskets.groupBy("issue_id").agg(F.count(F.lit(1)).alias("products")).agg(
        F.count(F.lit(1)), F.sum(size * (size - 1) / 2)
    ).first()
    total = F.lit(documents).cast(COUNT)
    tasks = int((met or 0) // PAIRS_PER_TASK) + 1
    products = baskets.groupBy("code").agg(F.count(F.lit(1)).alias("on_documents"))
    frequent = baskets.join(products.where(F.col("on_documents") >= min_documents), "code", "left_semi")
    parts = frequent.groupBy("issue_id").agg(F.ceil(F.count(F.lit(1)) / products_per_part).cast("int").alias("parts"))
    dealt = frequent.join(parts, "issue_id")
    first = dealt.select("issue_id", F.col("code").alias("code_a"), F.pmod(F.hash("code"), "parts").alias("part"))
    second = dealt.select("issue_id", F.col("code").alias("code_b"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    pairs = (
        first.repartition(tasks, "issue_id", "part").join(second.repartition(tasks, "issue_id", "part"), ["issue_id", "part"])
        .where("code_a < code_b")
        .groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("documents"))
        .where(F.col("documents") >= min_documents)
    )
    for side in ("a", "b"):
        pairs = pairs.join(products.select(F.col("code").alias(f"code_{side}"), F.col("on_documents").alias(f"documents_{side}")), f"code_{side}")
    together = F.col("documents").cast(COUNT) * total
    by_chance = F.col("documents_a").cast(COUNT) * F.col("documents_b").cast(COUNT)
    return pairs.where(together > by_chance).select(
        "code_a", "code_b", "documents", "documents_a", "documents_b",
        (together.cast("double") / by_chance.cast("double")).alias("lift"),
    )


def comparable(description: Column) -> Column:
    """A description without differences in case, accents and white space; NULL if nothing is left."""
    spaced = F.trim(F.regexp_replace(F.lower(description), r"[\x09-\x0D\x20\xA0]+", " "))
    return F.nullif(F.translate(spaced, ACCENTED, PLAIN), F.lit(""))


def duplicate_products(catalog: DataFrame, monthly: DataFrame) -> DataFrame:
    """Products of the same description under several codes: the stock they need separately, and together.

    ``catalog`` holds the active products and ``monthly`` their month totals. The joint reorder point takes the demand of
    all codes added up per month, and the longest of their lead times.
    """
    same = catalog.groupBy(comparable(F.col("description")).alias("name")).agg(
        F.min(F.struct("code", "description")).alias("first"),
        F.array_sort(F.collect_set("code")).alias("codes"),
        F.max(days_of_lead(F.col("lead_time"))).alias("longest"),
    ).where(F.col("name").isNotNull() & (F.size("codes") > 1))
    same = same.select(F.col("first.code").alias("first_code"), F.col("first.description").alias("description"), "codes", "longest")
    members = same.select("first_code", F.explode("codes").alias("code")).join(catalog.select("code", "lead_time"), "code")
    demand = monthly.join(members, "code")

    q = F.col("quantity")
    moments = [F.count(q).alias("n"), F.sum(q).alias("total"), F.sum(square(q)).alias("total_sq")]

    def level(lead_time: Column) -> Column:
        return whole_reorder_point(F.col("n"), F.col("total"), F.col("total_sq"), lead_time)

    separate = demand.groupBy("first_code", "code", "lead_time").agg(*moments).groupBy("first_code").agg(
        F.count(F.lit(1)).alias("moved"), F.sum(level(days_of_lead(F.col("lead_time")))).alias("separate")
    )
    joint = demand.groupBy("first_code", "month").agg(F.sum("quantity").alias("quantity")).groupBy("first_code").agg(*moments)
    return same.join(separate, "first_code", "left").join(joint, "first_code", "left").select(
        "first_code", "description", "codes", F.coalesce("moved", F.lit(0)).cast("bigint").alias("moved"), "separate",
        level(F.col("longest")).alias("joint"),
    )
