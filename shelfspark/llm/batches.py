"""Appending columns that Python computes batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Rows turned into Python objects at a time; long texts make small batches worthwhile.
ROWS_AT_A_TIME = 256


def append_columns(df: DataFrame, inputs: list[str], added: str,
                   start: Callable[[], Callable[..., list]], end: Callable[[], None] | None = None) -> DataFrame:
    """``df`` with the columns of the DDL string ``added``.

    ``start()`` runs once per task and returns a function that takes the input
    columns as Python lists and returns one list per added column.  ``end()`` runs once
    the task has no more rows.  An input column that has the name of an added one is
    replaced.
    """
    new = StructType.fromDDL(added)
    taken = {f.name.lower() for f in new}
    kept = [f for f in df.schema if f.name.lower() not in taken]
    # A kept column is sent once, as batches of long texts are large.  Replaced inputs travel under names of their own.
    places = {f.name: i for i, f in enumerate(kept)}
    replaced = [c for c in dict.fromkeys(inputs) if c not in places]
    places |= {c: len(kept) + i for i, c in enumerate(replaced)}
    read = [places[c] for c in inputs]
    sent = df.select(*[df[f"`{f.name}`"] for f in kept],
                     *[df[f"`{c}`"].alias(f"__input_{i}") for i, c in enumerate(replaced)])
    schema = StructType(kept + new.fields)
    types = to_arrow_schema(new).types
    names, width = schema.names, len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_A_TIME):
                part = batch.slice(at, ROWS_AT_A_TIME)
                made = work(*(part.column(i).to_pylist() for i in read))
                yield pa.RecordBatch.from_arrays(
                    part.columns[:width] + [pa.array(v, t) for v, t in zip(made, types)], names)
        if end:
            end()

    return sent.mapInArrow(run, schema)


# Longer strings, such as text without spaces, hardly ever come again and would fill a cache.
LONGEST_KEPT = 64


class BoundedCache(dict):
    """A mapping that computes missing entries and starts over once it is full.

    Values of strings over ``LONGEST_KEPT`` characters are computed each time, so the
    number of entries bounds the memory.
    """

    def __init__(self, compute: Callable, most: int = 500_000, fixed: dict | None = None):
        super().__init__(fixed or {})
        self._compute, self._most, self._fixed = compute, most, fixed or {}

    def __missing__(self, key):
        if isinstance(key, (str, bytes)) and len(key) > LONGEST_KEPT:
            return self._compute(key)
        if len(self) >= self._most + len(self._fixed):
            self.clear()
            self.update(self._fixed)
        value = self[key] = self._compute(key)
        return value
