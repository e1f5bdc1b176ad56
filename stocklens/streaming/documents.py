"""Joining streams of document headers and lines that arrive in any order, however late.

A join of two streams keeps every row of both sides for as long as a partner might still come, which for documents is
forever. Here the state keeps each document's header and only those lines that still wait for one: as soon as the header
is there, lines pass straight through and leave nothing behind. The state therefore grows by one header per document,
not by its lines, and no document is ever too late.

A visit to the state costs as much as hundreds of rows, and so does each row that is handed to the processor. Documents
therefore share entries: up to 32,768 of them, fewer where numbers are left out, so that the entries stay small however
many documents there are. The rows of an entry travel, meet and wait as Arrow tables in binary form, never one by one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

# Of each range of 2^22 document numbers, every 128th shares an entry: neighbours, which arrive together, are spread over
# all tasks.
RANGE_BITS, ENTRIES = 22, 128

# Rows and bytes that a task gathers before it packs them by entry.
GATHERED_ROWS, GATHERED_BYTES = 1 << 20, 64 << 20


def entry_of(document: Column) -> Column:
    """The entry of the state that a document number belongs to."""
    number = document.cast("bigint")
    return F.shiftright(number, RANGE_BITS) * ENTRIES + F.pmod(number, F.lit(ENTRIES))


def _packed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpacked(packs: Iterable[bytes]) -> pa.Table | None:
    """The rows of all packs, in their order; None without any pack."""
    tables = [pa.ipc.open_stream(pack).read_all() for pack in packs]
    return pa.concat_tables(tables).combine_chunks() if tables else None


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    found, rows, size = [], 0, 0
    for batch in batches:
        found.append(batch)
        rows, size = rows + batch.num_rows, size + batch.nbytes
        if rows >= GATHERED_ROWS or size >= GATHERED_BYTES:
            yield pa.Table.from_batches(found)
            found, rows, size = [], 0, 0
    if rows:
        yield pa.Table.from_batches(found)


def pack_by_entry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per entry with a pack of its rows. The first column of ``batches`` is the entry."""
    for table in _gathered(batches):
        table = table.sort_by(table.column_names[0]).combine_chunks()
        entries, rows = table.column(0).to_numpy(), table.remove_column(0)
        starts = np.flatnonzero(np.diff(entries, prepend=entries[0] - 1))
        packs = [_packed(rows.slice(start, end - start)) for start, end in zip(starts, [*starts[1:], len(entries)])]
        yield from pa.table({"entry": entries[starts], "pack": pa.array(packs, pa.binary())}).to_batches(max_chunksize=1000)


def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pack in batch.column(0):
            yield from pa.ipc.open_stream(pack.as_buffer())


def _first_of_each(new: pa.Table | None, known: pa.Table | None) -> pa.Table | None:
    """The first header of each document that is not yet known; None if there is none."""
    if new is None:
        return None
    documents = pd.Series(new.column(0).to_numpy())
    wanted = ~documents.duplicated()
    if known is not None:
        wanted &= ~documents.isin(known.column(0).to_numpy())
    return new.filter(pa.array(wanted)) if wanted.any() else None


class LineMatcher(StatefulProcessor):
    """Emits the lines of each document with its header once both have arrived.

    The first column of lines and of headers is the document number.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.headers = handle.getListState("headers", "pack binary")
        self.waiting = handle.getListState("waiting", "pack binary")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timer_values) -> Iterator[pd.DataFrame]:
        lines, new = [], []
        for frame in rows:
            for is_line, pack in zip(frame["is_line"], frame["pack"]):
                (lines if is_line else new).append(pack)
        headers = _unpacked([pack for pack, in self.headers.get()] if self.headers.exists() else [])
        new = _first_of_each(_unpacked(new), headers)
        if new is not None:
            self.headers.appendValue((_packed(new),))
            headers = new if headers is None else pa.concat_tables([headers, new])
            if self.waiting.exists():
                lines += [pack for pack, in self.waiting.get()]
                self.waiting.clear()
        if not lines:
            return
        lines = _unpacked(lines)
        if headers is None:
            self.waiting.appendValue((_packed(lines),))
            return
        at = pd.Index(headers.column(0).to_numpy()).get_indexer(lines.column(0).to_numpy())
        if (at < 0).any():
            self.waiting.appendValue((_packed(lines.filter(pa.array(at < 0))),))
            lines, at = lines.filter(pa.array(at >= 0)), at[at >= 0]
        if len(at):
            matched = headers.remove_column(0).take(pa.array(at))
            joined = pa.table([*lines.columns[1:], *matched.columns], names=[*lines.column_names[1:], *matched.column_names])
            yield pd.DataFrame({"pack": [_packed(joined)]})

    def close(self) -> None:
        pass


def join_documents(lines: DataFrame, headers: DataFrame, key: str) -> DataFrame:
    """The columns of ``lines`` and those of ``headers`` for every line whose document has a header.

    Both are streams with the document number ``key``. A document has one header: the first to arrive counts, so that a
    header delivered twice repeats nothing. Filter on header columns afterwards, or the lines of filtered documents
    would wait for good.
    """
    document = F.col(key).cast("bigint").alias("_document")
    attributes = headers.drop(key)

    def packs(df: DataFrame, columns: list[str], is_line: bool) -> DataFrame:
        numbered = df.where(F.col(key).isNotNull()).select(entry_of(F.col(key)).alias("_entry"), document, *columns)
        return numbered.mapInArrow(pack_by_entry, "entry bigint, pack binary").withColumn("is_line", F.lit(is_line))

    arrivals = packs(lines, lines.columns, True).unionAll(packs(headers, attributes.columns, False))
    matched = arrivals.groupBy("entry").transformWithStateInPandas(LineMatcher(), "pack binary", outputMode="append", timeMode="none")
    return matched.mapInArrow(unpack, T.StructType([*lines.schema.fields, *attributes.schema.fields]))
