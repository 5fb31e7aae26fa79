"""The rows before and after each row of a numbered table, without a window over all of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 100_000


def with_neighbours(rows: DataFrame, number: str, columns: list[str], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``previous`` and ``next``: the given columns of the rows numbered one lower and one higher, or NULL.

    ``number`` counts from 1 without gaps.  Rows are compared in blocks of equal size, and a
    row at a block's edge is copied into the block beside it, so no value can fill a task.
    """
    n = F.col(number)
    block = lambda place: F.floor(place / block_rows)
    spread = rows.withColumn("_block", F.explode(F.array_distinct(F.array(block(n - 2), block(n - 1), block(n)))))
    in_order = Window.partitionBy("_block").orderBy(number)
    beside = F.struct(*columns)
    return (spread.withColumns({"previous": F.lag(beside).over(in_order), "next": F.lead(beside).over(in_order)})
            .where(F.col("_block") == block(n - 1)).drop("_block"))
