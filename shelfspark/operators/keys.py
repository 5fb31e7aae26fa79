"""Key assignment for new rows: identity numbers and formatted text keys.

New rows get numbers ``start + 1, start + 2, ...`` without gaps, in the order of their key
columns.  A global ``row_number`` would pull every row into one task.  Instead each task
sorts one range of the keys and numbers it from zero, and the ranges before it are added
from a table with one row per range.  The sorted rows are stored before they are counted,
so a task that runs twice can't move a border between ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.columns import formatted_key, key_number
from shelfspark.session import written

# monotonically_increasing_id holds the range above this many bits, and the row's place below.
PLACE_BITS = 33


def number_rows(df: DataFrame, key_cols: list[str], start: Column | int, out: str) -> DataFrame:
    """Add ``out`` = start + 1.. in the order of ``key_cols``, the same at any partitioning.

    Rows with equal keys get different numbers in no fixed order.
    """
    ranged = df.repartitionByRange(*key_cols).sortWithinPartitions(*key_cols)
    placed = written(ranged.withColumn("_place", F.monotonically_increasing_id()), "numbered-rows")
    placed = placed.withColumn("_range", F.shiftright("_place", PLACE_BITS))
    sizes = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    place = F.col("_place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    # One row per shuffle partition at most.
    return (placed.join(F.broadcast(offsets), "_range")
                  .withColumn(out, (start_col + F.col("_off") + place + 1).cast("long"))
                  .drop("_place", "_range", "_off"))


def max_id(table: DataFrame, id_col: str) -> Column:
    """The table's largest id as a scalar subquery, 0 when the table is empty."""
    return table.select(F.coalesce(F.max(id_col), F.lit(0)).cast("long")).scalar()


def max_key_number(table: DataFrame, key_col: str, prefix: str) -> Column:
    """Largest number among keys of the form ``prefix`` + digits, 0 if none."""
    return table.select(F.coalesce(F.max(key_number(key_col, prefix)), F.lit(0)).cast("long")).scalar()


def identity_keys(target: DataFrame, new_rows: DataFrame, id_col: str, key_cols: list[str]) -> DataFrame:
    """Give new rows increasing integer keys above the target's largest one."""
    return number_rows(new_rows, key_cols, max_id(target, id_col), id_col)


def formatted_keys(target: DataFrame, new_rows: DataFrame, id_col: str, prefix: str,
                   key_cols: list[str]) -> DataFrame:
    """Give new rows text keys such as ``CUST-000001``, above the largest existing number."""
    n = number_rows(new_rows, key_cols, max_key_number(target, id_col, prefix), "_num")
    return n.withColumn(id_col, formatted_key(prefix, "_num")).drop("_num")
