"""Rows that stream through a task in order, from Arrow batches and back."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

#: A batch is closed after so many rows, or once they hold about so many characters.
MOST_ROWS, MOST_CHARACTERS = 10_000, 1_000_000


#: Rows whose texts are turned into Python strings together.
FEW_ROWS = 500


def few_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, for work on Python strings, which take several times a text's size."""
    for batch in batches:
        for at in range(0, len(batch), FEW_ROWS):
            yield batch.slice(at, FEW_ROWS)


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def in_batches(rows: Iterable[tuple], schema: pa.Schema, characters: Callable[[tuple], int] = len) -> Iterator[pa.RecordBatch]:
    """Gather rows into batches; ``characters`` tells about how long a row is."""
    def closed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)

    held, total = [], 0
    for row in rows:
        held.append(row)
        total += characters(row)
        if len(held) == MOST_ROWS or total >= MOST_CHARACTERS:
            yield closed()
            held, total = [], 0
    if held:
        yield closed()
