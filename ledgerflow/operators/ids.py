"""Surrogate keys that do not depend on how the work is split.

A global ``row_number()`` over an unpartitioned window runs in one task. The
helpers here give the same numbers with distributed work only: a range
partitioned sort puts rows in key order across partitions, each row gets its
position inside its partition, and the partition sizes (one small row per
partition) give each partition's offset. The positioned rows are written
once to the shared checkpoint folder so that both uses of the numbering read
the same positions, even when tasks are retried on other executors. So are the
rows before the sort, which reads them twice and takes more tasks for more rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.plans.staging import line_tasks
from ledgerflow.session import materialize

# monotonically_increasing_id() keeps the partition index above bit 33.
_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def sequential_ids(
    df: DataFrame,
    order: Sequence[Column | str],
    id_col: str,
    start: Column | int = 1,
) -> DataFrame:
    """Number the rows ``start, start + 1, ...`` in the given total order.

    ``order`` must break all ties, otherwise the numbering of tied rows is
    arbitrary. ``start`` may be a literal or a column of a one-row
    DataFrame-free expression such as ``F.lit(n)``.
    """
    rows = materialize(df, "id-rows")
    tasks = line_tasks(rows)
    positioned = materialize(
        rows.repartitionByRange(*([tasks] if tasks else []), *order).sortWithinPartitions(*order).withColumn("_seq_mid", F.monotonically_increasing_id()),
        "ids",
    )
    part = F.shiftright(F.col("_seq_mid"), _POSITION_BITS)
    sizes = positioned.groupBy(part.alias("_seq_part")).agg(F.count(F.lit(1)).alias("_seq_n"))
    offsets = sizes.select(
        "_seq_part",
        F.coalesce(
            F.sum("_seq_n").over(
                Window.orderBy("_seq_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_seq_off"),
    )
    # One row per partition of the sort: its size is bounded by the partition
    # count, never by the data, so broadcasting it is safe.
    first = start if isinstance(start, Column) else F.lit(start)
    return (
        positioned.join(F.broadcast(offsets), part == F.col("_seq_part"))
        .withColumn(
            id_col,
            (first + F.col("_seq_off") + F.col("_seq_mid").bitwiseAND(F.lit(_POSITION_MASK))).cast("long"),
        )
        .drop("_seq_mid", "_seq_part", "_seq_off")
    )


def ordinals_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    ordinal_col: str,
) -> DataFrame:
    """Number rows 1, 2, ... inside each group, in the given order.

    Unlike ``row_number().over(Window.partitionBy(group))`` this never puts a
    whole group into one task: rows are numbered globally with
    ``sequential_ids`` and each group's smallest number is subtracted.
    """
    numbered = sequential_ids(df, [*group, *order], "_ord_global")
    firsts = numbered.groupBy(*group).agg(F.min("_ord_global").alias("_ord_first"))
    return (
        numbered.join(firsts, list(group))
        .withColumn(ordinal_col, (F.col("_ord_global") - F.col("_ord_first") + 1).cast("int"))
        .drop("_ord_global", "_ord_first")
    )
