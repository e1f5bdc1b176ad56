"""Language identification by cross-parsing.

A suffix automaton of labelled text holds every string that occurs in it. Parsing a document against it cuts the
document into phrases, each the longest match from where the last one ended. The closer the document's language is to
the labelled text, the longer the matches and the fewer the phrases. The language needing the fewest phrases,
normalised for the size of its labelled text, wins.

The automata are learned from a bounded sample; every document is parsed whole. Documents are parsed many at a time: in
windows of ``WINDOW`` symbols, all windows of a batch take one step together through a transition table.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.llm.tables import read_documents

# Labelled text that is learned per language: at most so many documents, and characters of each.
SAMPLE_DOCUMENTS = 96
SAMPLE_CHARS = 600
UNKNOWN = "und"
WINDOW = 256
# Characters parsed at a time; bounds the memory of a task whatever the length of a text.
SLICE = 1_000_000

SPACE = 0
# Symbols for letters. Where the labelled texts have more letters, the rarer ones are spelled with ``DIGITS`` of these.
MAX_LETTERS = 250
DIGITS = 32
# How far each of a spelled letter's four digits is shifted in its code point.
SHIFTS = np.array([15, 10, 5, 0], np.uint32)
PHRASE_END = 1 << 30
STATE = PHRASE_END - 1


def plain(text: str) -> str:
    return unicodedata.normalize("NFC", text.lower())


@dataclass
class LanguageModel:
    """Suffix automata of all languages in one table.

    ``moves[state + symbol]`` is the next state; ``PHRASE_END`` is set where the match ended and a new one began.
    States count in steps of ``width``. ``symbols`` maps code points to symbols, and rare letters to ``width - 2``. If
    ``first_digit`` is set, those are spelled with four digits each, so that every letter is told from the others.
    """

    languages: list[str]
    roots: np.ndarray
    norms: np.ndarray
    moves: np.ndarray
    symbols: np.ndarray
    width: int
    first_digit: int = 0

    def to_symbols(self, text: str) -> np.ndarray:
        codes = np.frombuffer(plain(text).encode("utf-32-le", "replace"), np.uint32)
        found = self.symbols[codes]
        rare = found == self.width - 2
        if self.first_digit and rare.any():
            copies = np.where(rare, len(SHIFTS), 1)
            digits = self.first_digit + (codes[rare][:, None] >> SHIFTS) % DIGITS
            found = np.repeat(found, copies)
            found[np.repeat(rare, copies)] = digits.ravel()
        repeated_space = (found[1:] == SPACE) & (found[:-1] == SPACE)
        return found[np.concatenate(([True], ~repeated_space))] if len(found) else found

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases needed per language (rows) and text (columns)."""
        lengths = np.array([len(t) for t in texts])
        windows = -(-lengths // WINDOW)
        first = np.cumsum(windows) - windows
        steps = np.full((WINDOW, windows.sum()), self.width - 1, np.uint8)
        for text, start in zip(texts, first, strict=True):
            whole = len(text) // WINDOW
            steps[:, start : start + whole] = text[: whole * WINDOW].reshape(whole, WINDOW).T
            if rest := len(text) - whole * WINDOW:
                steps[:rest, start + whole] = text[whole * WINDOW :]
        state = np.repeat(self.roots[:, None], steps.shape[1], axis=1)
        ended = np.zeros(state.shape, np.int32)
        for symbols in steps:
            state += symbols
            move = self.moves.take(state)
            ended += move >> 30
            state = move & STATE
        totals = np.concatenate((np.zeros((len(ended), 1), np.int64), np.cumsum(ended, axis=1)), axis=1)
        return totals[:, first + windows] - totals[:, first]

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and score per text: the score is how many phrases fewer than the runner-up it needs, as a share."""
        counts = np.zeros((len(self.languages), len(texts)))
        has_letter = np.zeros(len(texts), bool)
        waiting: list[np.ndarray] = []
        owners: list[int] = []
        size = 0

        def parse() -> None:
            np.add.at(counts.T, owners, self.phrases(waiting).T)
            waiting.clear()
            owners.clear()

        for i, text in enumerate(texts):
            for start in range(0, len(text or ""), SLICE):
                symbols = self.to_symbols(text[start : start + SLICE])
                has_letter[i] |= bool((symbols != SPACE).any())
                waiting.append(symbols)
                owners.append(i)
                size += len(symbols)
                if size >= SLICE:
                    parse()
                    size = 0
        if waiting:
            parse()
        if not self.languages:
            return [(UNKNOWN, 0.0)] * len(texts)
        costs = (counts + 1) * self.norms[:, None]
        best = costs.argmin(axis=0)
        ranked = np.sort(costs, axis=0)
        margin = 1 - ranked[0] / ranked[1] if len(self.languages) > 1 else np.ones(len(texts))
        return [
            (self.languages[b], float(m)) if known else (UNKNOWN, 0.0)
            for b, m, known in zip(best, margin, has_letter, strict=True)
        ]


def suffix_automaton(text: np.ndarray) -> list[dict[int, int]]:
    """The transitions of the smallest automaton that accepts every substring of ``text``; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for symbol in text.tolist():
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        state = last
        while state >= 0 and symbol not in moves[state]:
            moves[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = moves[state][symbol]
            if length[target] != length[state] + 1:
                copy = len(moves)
                moves.append(dict(moves[target]))
                link.append(link[target])
                length.append(length[state] + 1)
                while state >= 0 and moves[state].get(symbol) == target:
                    moves[state][symbol] = copy
                    state = link[state]
                link[target] = copy
                target = copy
            link[new] = target
        last = new
    return moves


def build_model(samples: dict[str, list[str]]) -> LanguageModel:
    """Learn from labelled texts per language; languages without any letter in their texts are left out."""
    joined = {lang: [plain(t) for t in sorted(texts)] for lang, texts in sorted(samples.items())}
    letters = Counter(c for texts in joined.values() for t in texts for c in t if c.isalpha())
    spelled = DIGITS if len(letters) > MAX_LETTERS else 0
    known = [c for c, _ in sorted(letters.items(), key=lambda x: (-x[1], x[0]))[: MAX_LETTERS - spelled]]
    width = len(known) + spelled + 3
    other, padding = width - 2, width - 1
    symbols = np.fromiter((other if chr(i).isalpha() else SPACE for i in range(0x110000)), np.uint8, 0x110000)
    for i, c in enumerate(known):
        symbols[ord(c)] = i + 1
    model = LanguageModel([], np.zeros(0, np.int32), np.zeros(0), np.zeros(0, np.int32), symbols, width, len(known) + 1 if spelled else 0)
    tables, roots, norms, size = [], [], [], 0
    for lang, texts in joined.items():
        # The padding symbol never occurs in a parsed text, so no match runs from one sample into the next.
        text = np.concatenate([np.append(model.to_symbols(t), padding).astype(np.uint8) for t in texts])
        if not np.isin(text, [SPACE, padding], invert=True).any():
            continue
        automaton = suffix_automaton(text)
        table = np.full((len(automaton), width), -1, np.int64)
        for state, moves in enumerate(automaton):
            table[state, list(moves)] = list(moves.values())
        restart = np.where(table[0] >= 0, table[0], 0)
        table = np.where(table >= 0, table * width + size, (restart * width + size) | PHRASE_END)
        table[:, other] = size | PHRASE_END
        table[:, padding] = size
        tables.append(table.ravel())
        model.languages.append(lang)
        roots.append(size)
        norms.append(np.log2(len(text) + 1))
        size += table.size
    if tables:
        model.moves = np.concatenate(tables).astype(np.int32)
        model.roots, model.norms = np.array(roots, np.int32), np.array(norms)
    return model


def sample_piece(text: Column, draw: Column) -> Column:
    """``SAMPLE_CHARS`` neighbouring characters from a place in the text that ``draw`` decides.

    Every place is as likely, so headers in another language that many texts begin with are not learned in their stead.
    """
    places = F.greatest(F.length(text) - SAMPLE_CHARS, F.lit(0)) + 1
    return F.substring(text, (F.pmod(draw, places) + 1).cast("int"), F.lit(SAMPLE_CHARS))


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from the rows of ``labelled`` (``doc_id, lang, text``) that have a label.

    Per language, the rows are dealt into ``SAMPLE_DOCUMENTS`` slots by a hash of their id, and the smallest hash in
    each slot is taken. The first pass reads ids and labels only.
    """
    rows = labelled.where("lang IS NOT NULL").select("lang", "text", F.xxhash64("doc_id").alias("draw"))
    chosen = rows.groupBy("lang", F.pmod("draw", F.lit(SAMPLE_DOCUMENTS)).alias("slot")).agg(F.min("draw").alias("draw"))
    sample = (
        rows.join(F.broadcast(chosen.drop("slot")), ["lang", "draw"])
        .groupBy("lang", "draw")
        .agg(F.min(sample_piece(F.coalesce("text", F.lit("")), F.col("draw"))).alias("text"))
    )
    texts: dict[str, list[str]] = {}
    for row in sample.collect():
        texts.setdefault(row["lang"], []).append(row["text"])
    return build_model(texts)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), predicted from ``text`` alone.

    NULL text and text without a letter give ``und`` with score 0, as does every text if no language was learned.
    Existing columns of these two names are replaced. Repeated rows get equal predictions.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(shared.value.predict(texts.tolist()), columns=["lang_pred", "score"])

    # Spark repeats a deterministic function for every filter on its result; this one is too dear to run twice.
    found = docs.drop("lang_pred", "score").withColumn("_found", predict.asNondeterministic()("text"))
    return found.select("*", "_found.lang_pred", "_found.score").drop("_found")


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out from learning to measure accuracy."""
    docs = read_documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = learn_languages(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
