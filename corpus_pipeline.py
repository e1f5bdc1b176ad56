"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns them with its decisions carried out. ``run``
stores the result of every stage in the shared checkpoint folder, so that a lost executor costs a re-read and no stage
is computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.llm import credentials, exact_copies, language, near_copies, packing
from stocklens.llm.tables import read_documents, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without a letter, and label those without a label if any language can be learned from the others."""
    model = language.learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # The documents travel as one column, so none of theirs can clash with the prediction's.
    found = language.identify_languages(docs.select(F.struct("*").alias("document"), "text"), model)
    known = found.where(F.col("lang_pred") != language.UNKNOWN)
    label = F.coalesce("document.lang", "lang_pred").alias("lang")
    return known.select(*[label if c == "lang" else F.col("document")[c].alias(c) for c in docs.columns])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return exact_copies.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = near_copies.near_copies(docs)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id")
    return docs.join(first, docs["doc_id"].eqNullSafe(first["doc_id"]), "left_semi")


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets by a mark; every document stays."""
    return credentials.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack_documents(docs, packing.tokenizer_definition())


STAGES = [
    ("language", keep_known_languages),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the documents in ``folder``."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
