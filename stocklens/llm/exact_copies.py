"""Exact duplicate texts, found by merging runs of digests in rounds.

Every document is reduced to a digest row, and the rows are dealt into runs. A run holds each digest once, with the
smallest document id and the number of copies seen. In every round, neighbouring runs are merged ``FAN_IN`` at a time
until one run is left. A text with very many copies therefore never gathers in one place: each run carries one row for
it, however many copies the run has seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.llm.tables import read_documents, stored

RUNS = 64
FAN_IN = 8
# Two texts count as equal only when all three agree.
DIGEST = ["text_sha256", "n_bytes", "second_hash"]


def one_space(text: Column) -> Column:
    """Each run of blanks, tabs and line ends as one space; NULL as empty text.

    Single spaces are left alone, which gives the same text with far fewer replacements.
    """
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def text_digests(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id`` and the digest of its normalised text."""
    text = docs.select("doc_id", one_space(F.col("text")).alias("normal"))
    return text.select(
        "doc_id",
        F.sha2("normal", 256).alias("text_sha256"),
        F.octet_length("normal").cast("long").alias("n_bytes"),
        F.xxhash64("normal").alias("second_hash"),
    )


def merge_runs(digests: DataFrame, runs: int = RUNS, fan_in: int = FAN_IN) -> DataFrame:
    """One row per digest: the smallest ``doc_id`` that has it, and the number of rows."""
    merged = digests.withColumn("run", F.pmod(F.xxhash64("doc_id"), F.lit(runs)))
    merged = merged.groupBy(*DIGEST, "run").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    while runs > 1:
        runs = -(-runs // fan_in)
        merged = (
            merged.withColumn("run", F.floor(F.col("run") / fan_in))
            .groupBy(*DIGEST, "run")
            .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        )
    return merged.drop("run")


def exact_copies(docs: DataFrame) -> DataFrame:
    """For each row of ``docs``, which document stays of all those with the same text.

    Needs ``doc_id`` and ``text``; other columns are ignored. NULL text equals empty text. Rows that repeat both id
    and text are one document and share its decision. A group whose ids are all NULL keeps its NULL rows. An empty
    table gives an empty result.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    digests = stored(text_digests(docs), "text-digests")
    return digests.join(merge_runs(digests), DIGEST).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text: the one with the smallest ``doc_id``. All columns stay as they are."""
    found = stored(exact_copies(docs), "exact-copies").where("kept").select("doc_id", "text_sha256")
    kept = docs.join(found, docs["doc_id"].eqNullSafe(found["doc_id"]), "left_semi")
    repeated = found.groupBy("doc_id", "text_sha256").count().where("count > 1")
    if repeated.isEmpty():
        return kept
    again = docs["doc_id"].eqNullSafe(repeated["doc_id"])
    return kept.join(repeated, again, "left_anti").union(kept.join(repeated, again, "left_semi").dropDuplicates(["doc_id", "text"]))


def exact_copy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the corpus with the document that stands for its text."""
    return exact_copies(read_documents(spark, folder))


REFERENCE_SQL = r"""
WITH normal AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id = min(doc_id) OVER same_text AS kept,
       text_sha256
FROM normal
WINDOW same_text AS (PARTITION BY text_sha256)
"""
