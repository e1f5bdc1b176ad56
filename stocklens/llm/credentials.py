"""Secrets in text: known patterns, and strings whose characters look random.

Three patterns find the secrets that have a recognisable form. Besides them, strings of one character class (hexadecimal
or the base-64 alphabet) are examined through a sliding window: the Shannon entropy of the window's characters is kept
up to date from the counts of the character that enters and the one that leaves. A string with a window above its
class's limit is reported unless an allow-list pattern explains it, such as a UUID or a placeholder.

Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.llm.tables import read_documents

ASSIGNMENT = (
    r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
MIN_ASSIGNED = 6
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_STRING = r"[0-9a-f]{24,}"

WINDOW = 20
# Per character class: what a candidate looks like, and the entropy in bits per character that a window must exceed.
CLASSES = {"hex": (r"^[0-9a-fA-F]+$", 3.0), "base64": (r"^[A-Za-z0-9+/_=-]+$", 3.7)}
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
# Random strings that are no secrets: UUIDs and digests of public files.
ALLOWED = [r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$", r"^(sha|SHA)(1|256|384|512)-"]
# Placeholders and runs of the alphabet or digits explain only the part of a string that they stand in.
PLACEHOLDER = r"(?i)example|sample|placeholder|xxxx|0000|abcdef|123456"
SEPARATOR = r"[+/_=-]"
KINDS = ["assign", "access", "hex", "entropy"]
REDACTED = "[secret]"


def running_sums(numbers: Column, piece: int = 256) -> Column:
    """0 and the sums of the first 1, 2, ... numbers of an array.

    Adding to an array copies it, so sums are formed within pieces, which are then raised by what comes before them.
    """

    def summed(part: Column) -> Column:
        return F.aggregate(part, F.array(F.lit(0)), lambda sums, n: F.array_append(sums, F.element_at(sums, -1) + n))

    def join(state: Column, part: Column) -> Column:
        raised = F.transform(F.slice(part, 2, piece), lambda n: n + state["total"])
        return F.struct(
            (state["total"] + F.element_at(part, -1)).alias("total"), F.array_append(state["parts"], raised).alias("parts")
        )

    pieces = F.sequence(F.lit(0), F.floor(F.size(numbers) / piece).cast("int"))
    parts = F.transform(pieces, lambda i: summed(F.slice(numbers, i * piece + 1, piece)))
    first = F.struct(F.lit(0).alias("total"), F.array(F.array(F.lit(0))).alias("parts"))
    return F.flatten(F.aggregate(parts, first, join, lambda state: state["parts"]))


def matches(text: Column, pattern: str) -> Column:
    """All matches in order as ``struct(value, start, end)``, in characters, end exclusive.

    Splitting at the matches gives the text between them; the running length of both gives the positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # One array is walked along with the other; looked up by index, it would be computed again for every match.
    lengths = F.flatten(F.zip_with(F.split(text, pattern, -1), found, lambda gap, m: F.array(F.length(gap), F.coalesce(F.length(m), F.lit(0)))))
    ends = F.get(F.transform(F.array(lengths), lambda numbers: running_sums(numbers)), F.lit(0))
    none = F.array().cast("array<struct<value:string,start:int,end:int>>")

    def placed(found_ends: Column) -> Column:
        return F.transform(
            found,
            lambda m, i: F.struct(
                m.alias("value"), F.get(found_ends, i * 2 + 1).alias("start"), F.get(found_ends, i * 2 + 2).alias("end")
            ),
        )

    # ``ends`` is computed once per text: it is the only element of the array that is transformed.
    return F.when(text.rlike(pattern), F.get(F.transform(F.array(ends), placed), F.lit(0))).otherwise(none)


def count_cost(n: Column) -> Column:
    """n * log2(n); the sum over all counts of a window gives its entropy."""
    return F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(0.0)


def highest_entropy(text: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy of any ``window`` neighbouring characters of ``text`` (ASCII)."""
    codes = F.transform(F.filter(F.split(text, ""), lambda c: c != ""), lambda c: F.ascii(c))
    # Each character beside the one that leaves the window as it enters; -1 while the window fills.
    moves = F.zip_with(
        codes, F.concat(F.array_repeat(F.lit(-1), window), codes), lambda enters, leaves: F.struct(enters.alias("enters"), leaves.alias("leaves"))
    )

    def step(state: Column, move: Column) -> Column:
        counts, enters, leaves = state["counts"], move["enters"], move["leaves"]
        more, less = F.get(counts, enters), F.get(counts, leaves)
        changed = count_cost(more + 1) - count_cost(more) + F.when(leaves >= 0, count_cost(less - 1) - count_cost(less)).otherwise(0.0)
        cost = state["cost"] + F.when(enters == leaves, 0.0).otherwise(changed)
        return F.struct(
            F.transform(
                counts, lambda n, c: n + F.when(c == enters, 1).otherwise(0) - F.when(c == leaves, 1).otherwise(0)
            ).alias("counts"),
            cost.alias("cost"),
            (state["seen"] + 1).alias("seen"),
            F.when(state["seen"] + 1 >= window, F.least(state["least"], cost)).otherwise(state["least"]).alias("least"),
        )

    start = F.struct(
        F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("cost"), F.lit(0).alias("seen"), F.lit(1e9).alias("least")
    )
    entering = F.filter(moves, lambda move: move["enters"].isNotNull())  # the shifted codes are longer by the window
    return F.aggregate(entering, start, step, lambda state: F.lit(log2(window)) - state["least"] / window)


def without_placeholders(value: Column) -> Column:
    """The value without those of its parts between separators that hold a placeholder word."""
    parts = F.filter(F.split(value, SEPARATOR), lambda part: ~part.rlike(PLACEHOLDER))
    return F.when(value.rlike(PLACEHOLDER), F.array_join(parts, "-")).otherwise(value)


def looks_random(value: Column) -> Column:
    """Whether a candidate mixes letters and digits, is above its class's limit and is not on the allow-list.

    ``value`` is judged without the parts that are placeholders (``without_placeholders``).
    """
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(pattern)
    limit = F.lit(None).cast("double")
    for shape, bits in reversed(CLASSES.values()):
        limit = F.when(value.rlike(shape), bits).otherwise(limit)
    mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    return F.when(mixed & ~allowed, highest_entropy(value) > limit).otherwise(False)


def spans(found: Column, kind: str) -> Column:
    """``struct(start, rank, end, kind)``, which sorts by start and then in the order of ``KINDS``."""
    return F.transform(
        found,
        lambda m: F.struct(
            m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind")
        ),
    )


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``base_spans`` (the three patterns) and ``secret_spans`` (those and the random-looking strings).

    Both are arrays of ``struct(start, rank, end, kind)`` in order; positions count characters, end exclusive. NULL
    and empty text have none. Existing columns of these names are replaced; repeated rows get equal spans.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    assigned = F.filter(
        matches(text, ASSIGNMENT), lambda m: F.length(F.regexp_extract(m["value"], ASSIGNMENT, 1)) >= MIN_ASSIGNED
    )
    base = F.concat(
        spans(assigned, "assign"), spans(matches(text, ACCESS_KEY), "access"), spans(matches(text, HEX_STRING), "hex")
    )
    found = docs.withColumn("base_spans", F.array_sort(base))
    random = F.filter(outside(F.col("base_spans"), matches(text, CANDIDATE)), lambda m: looks_random(without_placeholders(m["value"])))
    return found.withColumn("secret_spans", F.array_sort(F.concat("base_spans", spans(random, "entropy"))))


def outside(known: Column, found: Column) -> Column:
    """Those matches in ``found`` that lie in none of the spans ``known``, by one walk through both in order."""
    none = F.lit(None).cast("string")
    both = F.concat(
        F.transform(known, lambda b: F.struct(b["start"].alias("start"), F.lit(0).alias("new"), b["end"].alias("end"), none.alias("value"))),
        F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(1).alias("new"), m["end"].alias("end"), m["value"].alias("value"))),
    )

    def walk(state: Column, span: Column) -> Column:
        covered = (span["new"] == 0) | (span["end"] <= state["end"])
        return F.struct(
            F.when(span["new"] == 0, F.greatest(state["end"], span["end"])).otherwise(state["end"]).alias("end"),
            F.when(covered, state["kept"]).otherwise(F.array_append(state["kept"], span)).alias("kept"),
        )

    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,new:int,end:int,value:string>>").alias("kept"))
    return F.when(F.size(found) > 0, F.aggregate(F.array_sort(both), start, walk, lambda state: state["kept"])).otherwise(start["kept"])


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mark; texts without one and other columns are unchanged."""
    text = F.col("text")

    def cut(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["end"] + 1, span["start"] - state["end"])
        apart = span["start"] >= state["end"]
        return F.struct(
            F.greatest(state["end"], span["end"]).alias("end"),
            F.when(apart, F.concat(state["kept"], gap, F.lit(REDACTED))).otherwise(state["kept"]).alias("kept"),
        )

    clean = F.aggregate(
        "secret_spans",
        F.struct(F.lit(0).alias("end"), F.lit("").alias("kept")),
        cut,
        lambda state: F.concat(state["kept"], F.substring(text, state["end"] + 1, F.length(text))),
    )
    found = find_secrets(docs.select(F.struct("*").alias("document"), "text"))
    redacted = F.when(F.size("secret_spans") > 0, clean).otherwise(text)
    return found.select(*[redacted.alias(c) if c == "text" else F.col("document")[c].alias(c) for c in docs.columns])


def written(found: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = find_secrets(read_documents(spark, folder).select("doc_id", "text"))
    def count(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, KINDS[:3]), F.sha2(written(F.col("base_spans")), 256).alias("base_sha256"), written(F.col("secret_spans")).alias("spans")
    )
