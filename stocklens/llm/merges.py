"""Byte-pair encoding as an automaton over tokens.

The automaton has one state per token, "the last token was x", and an arc y wherever token y may follow. It starts with
an arc for every single symbol everywhere. Each merge (u, v) then adds a gadget: the state of the new token uv copies
the arcs of v, every state with an arc u gets an arc uv, and the state of u loses its arc v, because a u followed by v is
now always written uv. When all merges are in, exactly one path spells each word, and its arcs are the word's tokens.

Copied arcs are not stored. Whether an arc exists is looked up by going back through the gadgets that copied it, and the
answers are kept in a table.
"""

from __future__ import annotations

import json
import os
import re
import sys
from collections.abc import Callable, Iterator
from functools import lru_cache
from struct import pack

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from stocklens.llm.tables import read_documents

# Entries kept per task of each look-up table, and the longest piece of text that is kept.
MAX_KEPT = 300_000
MAX_PIECE = 64


def byte_symbols() -> dict[int, str]:
    """Byte-level vocabularies write a byte as its Latin-1 character if that is visible, else as the next free
    character from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(0x100 + i) for i, b in enumerate(hidden)}


BYTE_SYMBOLS = byte_symbols()


class MergeAutomaton:
    """Splits words into their tokens."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], suffix: str = "") -> None:
        self.suffix = suffix
        self.parts: dict[int, tuple[int, int]] = {}
        self.formed: dict[int, int] = {}
        self.ranks: dict[tuple[int, int], int] = {}
        self.arcs: dict[tuple[int, int], bool] = {}
        built = {left + right for left, right in merges}
        self.tokens = {text: i for text, i in vocabulary.items() if text not in built}
        for rank, (left, right) in enumerate(merges):
            self.add_gadget(rank, left, right, vocabulary[left + right])
        # The longest token for each three first symbols.
        self.reach: dict[str, int] = {}
        for text in (token.removesuffix(suffix) for token in self.tokens):
            self.reach[text[:3]] = max(len(text), self.reach.get(text[:3], 0))

    def add_gadget(self, rank: int, left: str, right: str, token: int) -> None:
        """Add the arcs of one merge. Without a path left-right at this point, the merge can never happen."""
        u, v = self.tokens.get(left), self.tokens.get(right)
        reachable = u is not None and v is not None and self.has_arc(u, v)
        if u is not None and v is not None:
            self.ranks.setdefault((u, v), rank)
        if reachable and token not in self.parts:
            self.parts[token] = (u, v)
            self.formed[token] = rank
            self.tokens[left + right] = token

    def has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow ``state``, traced back through the gadgets that copied the arc.

        A new state copies the arcs of its right part before the merge removes one; an arc for a new token is copied
        from the arc of its left part after that removal.
        """
        limit = sys.maxsize
        while True:
            rank = self.ranks.get((state, token))
            if rank is not None and rank < limit:
                return False
            state_formed, token_formed = self.formed.get(state, -1), self.formed.get(token, -1)
            if state_formed < 0 and token_formed < 0:
                return True
            if state_formed > token_formed:
                limit, state = state_formed, self.parts[state][1]
            else:
                limit, token = token_formed + 1, self.parts[token][0]

    def encode(self, word: str) -> list[int]:
        """The arcs of the one path that spells ``word``; the suffix marks its last symbol.

        The longest arc is tried first. A start of the word has one path only, so each position is entered at most
        once, however often the search has to step back.
        """
        tokens, arcs, reach, size = self.tokens, self.arcs, self.reach, len(word)
        suffix = self.suffix
        path: list[int] = []
        begins: list[int] = []
        begin, end = 0, min(size, reach.get(word[:3], 3))
        while begin < size:
            while end > begin:
                token = tokens.get(word[begin:end] if end < size else word[begin:] + suffix)
                if token is not None:
                    if not path:
                        break
                    arc = (path[-1], token)
                    allowed = arcs.get(arc)
                    if allowed is None:
                        if len(arcs) >= MAX_KEPT:
                            arcs.clear()
                        allowed = arcs[arc] = self.has_arc(*arc)
                    if allowed:
                        break
                end -= 1
            if end > begin:
                path.append(token)
                begins.append(begin)
                begin, end = end, min(size, end + reach.get(word[end : end + 3], 3))
            elif path:
                path.pop()
                begin, end = begins.pop(), begin - 1
            else:
                raise ValueError(f"the vocabulary cannot spell {word!r}")
        return path


class RecentPieces(dict):
    """A look-up table that computes missing entries and forgets those not used for long."""

    def __init__(self, compute: Callable[[str], tuple[bytes, str]]) -> None:
        self.compute = compute
        self.older: dict[str, tuple[bytes, str]] = {}

    def __missing__(self, piece: str) -> tuple[bytes, str]:
        if piece[-1:] in {",", "."} and piece[:-1].isalpha():  # two words; kept apart, they are found more often
            (ids, labels), (mark_ids, mark_labels) = self[piece[:-1]], self[piece[-1]]
            return ids + mark_ids, labels + mark_labels
        entry = self.older.get(piece) or self.compute(piece)
        if len(piece) <= MAX_PIECE:
            if len(self) >= MAX_KEPT:
                self.older = dict(self)
                self.clear()
            self[piece] = entry
        return entry


class TextEncoder:
    """Encodes whole texts. Normalisation and the rule for splitting into words are the tokenizer file's own; the
    tokens of each word come from the automaton."""

    def __init__(self, definition: str) -> None:
        model = json.loads(definition)
        vocabulary = model["model"]["vocab"]
        self.normalizer = Tokenizer.from_str(definition).normalizer
        split_rule = model["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(split_rule.replace(r"\s", r"\p{White_Space}"))
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["model"]["merges"]]
        self.automaton = MergeAutomaton(vocabulary, merges, model["model"]["end_of_word_suffix"] or "")
        self.special = {x["content"]: x["id"] for x in model["added_tokens"]}
        self.labels = {i: text for text, i in (vocabulary | self.special).items()}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.pieces = RecentPieces(lambda piece: self.entry(self.piece_ids(piece)))

    def entry(self, ids: list[int]) -> tuple[bytes, str]:
        return pack(f"<{len(ids)}I", *ids), "".join([self.labels[i] + " " for i in ids])

    def piece_ids(self, piece: str) -> list[int]:
        if piece.isascii() and piece.isalpha():
            return self.automaton.encode(piece)
        words = [w.encode().decode("latin-1").translate(BYTE_SYMBOLS) for w in self.split.findall(piece)]
        return [i for word in words for i in self.automaton.encode(word)]

    def encode(self, text: str) -> tuple[bytes, str]:
        """The ids of ``text`` as little-endian 32-bit integers, and the decoded text: the arc labels in order."""
        entries: list[tuple[bytes, str]] = []
        for part in self.cut.split(text) if self.cut else [text]:
            if part in self.special:
                entries.append(self.entry([self.special[part]]))
            else:
                pieces = self.pieces
                entries += [pieces[piece] for piece in self.normalizer.normalize_str(part).split(" ")]
        return b"".join([e[0] for e in entries]), "".join([e[1] for e in entries])[:-1]


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """The encoder of a worker process, shared by its tasks."""
    return TextEncoder(definition)


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """Encode and decode every text with the tokenizer ``definition`` (the content of its JSON file).

    Needs ``doc_id`` and ``text``; other columns are ignored. NULL and empty text have no tokens. Repeated rows are
    encoded alike, and an empty table gives an empty result.

    Returns ``doc_id, ids`` (binary, little-endian 32-bit) and ``decoded`` (string).
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                found = [encoder.encode(text or "") for text in part.column(1).to_pylist()]
                ids = pa.array([f[0] for f in found], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), ids, pa.array([f[1] for f in found], pa.string())], ["doc_id", "ids", "decoded"]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids binary, decoded string")


def encoding_report(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    return encode_documents(read_documents(spark, folder), definition).selectExpr(
        "doc_id",
        "CAST(octet_length(ids) DIV 4 AS bigint) AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
