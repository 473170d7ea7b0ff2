"""Mixing sources to target weights, with DataFrame functions only.

Every source gets a target number of words. A source with a target above its
size is taken whole as often as it fits, and a part of it once more. That part
is chosen by hash: each document has a fixed pseudo-random number, and those
below the source's threshold are in. To find the threshold without sorting,
words are summed by source and by the number's highest bits. The bucket in
which the budget runs out is then split by the next bits, and only that one,
until single documents are left. Sums combine before they are shuffled, so a
source that holds most of the corpus costs as little as any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import materialize

MOST_REPEATS = 3
LEVEL_BITS = 12
LEVELS = 4
_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Number of words in a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, most: int = MOST_REPEATS) -> DataFrame:
    """Adds ``target`` to ``sizes(source, source_size, weight)``, a row for each source.

    The sources share the sum of all sizes by weight. No target exceeds
    ``most`` times its source's size; what a source cannot take goes to the
    others by weight, until none is above. With sources in the order in which
    they reach that limit, the share of one unit of weight follows from running sums.
    """
    limit = F.col("source_size") * F.lit(float(most))
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())  # a row for each source, not for each document
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    shares = sizes.withColumn("_share", left / open_weight)
    return shares.withColumn("target", F.least(limit, F.col("weight") * F.max("_share").over(everything))).drop("_share")


def cycled_weights(sizes: DataFrame, cycle: int = 3) -> DataFrame:
    """Adds ``weight`` to a row for each source: 1, 2, ... ``cycle``, repeating, by the name's code points, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sizes.withColumn("weight", (place - 1) % cycle + 1)


def mix(docs: DataFrame, weights: DataFrame | None = None, most: int = MOST_REPEATS) -> DataFrame:
    """``(doc_id, source, size, source_size, target, copies, taken)`` for every row of ``docs(doc_id, text, source, ...)``.

    ``copies`` says how often the mix takes the document (0 to ``most``),
    ``taken`` the words that makes. ``weights(source, weight)`` gives the
    sources' positive weights, by default 1, 2 and 3 in turn; a source without
    a weight takes nothing. Null is a source like any other. A null or
    wordless text has size 0. Rows that share an id are taken or left together.
    Each source ends within half a document of its target.
    """
    number = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - LEVEL_BITS * LEVELS)
    source = F.col("source").cast("string")
    sized = materialize(docs.select("doc_id", source.alias("source"), word_count("text").alias("size"), number.alias("number")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    if weights is None:
        sources = cycled_weights(sources)
    else:
        given = weights.select(F.col("source").alias("_given"), F.col("weight"))
        sources = sources.join(given, F.col("source").eqNullSafe(F.col("_given")), "left").drop("_given")
        sources = sources.withColumn("weight", F.coalesce("weight", F.lit(0))).filter("weight > 0")
    targets = source_targets(sources, most).withColumn(
        "whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    )
    targets = materialize(targets.withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size")), "targets")
    limits = _thresholds(sized, targets)
    named = limits.withColumnRenamed("source", "_source")
    copies = F.coalesce(F.col("whole") + (F.col("number") < F.col("threshold")).cast("long"), F.lit(0))
    return (
        sized.join(named, F.col("source").eqNullSafe(F.col("_source")), "left")
        .withColumn("copies", copies)
        .select(
            "doc_id",
            "source",
            "size",
            F.coalesce("source_size", F.lit(0)).cast("long").alias("source_size"),
            F.coalesce("target", F.lit(0.0)).alias("target"),
            "copies",
            (F.col("size") * F.col("copies")).alias("taken"),
        )
    )


def _thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Adds ``threshold`` to each source: documents with a smaller number make up its ``budget``."""
    state = targets.withColumns({"prefix": F.lit(0).cast("long"), "left": F.col("budget")})
    for level in range(LEVELS):
        shift = LEVEL_BITS * (LEVELS - 1 - level)
        bucket = F.shiftrightunsigned("number", shift)
        open_buckets = state.select(F.col("source").alias("_source"), "prefix", "left")
        inside = F.col("source").eqNullSafe(F.col("_source")) & (F.shiftrightunsigned("number", shift + LEVEL_BITS) == F.col("prefix"))
        # At most 4,096 sums for each source.
        sums = sized.join(open_buckets, inside).groupBy("_source", "left", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
        running = F.sum("words").over(Window.partitionBy("_source").orderBy("bucket"))
        fits = F.col("total") <= F.col("left")
        if level == LEVELS - 1:  # the nearer side of the last document counts
            fits = F.col("total") - F.col("words") / 2 <= F.col("left")
        edge = (
            sums.withColumn("total", running)
            .groupBy("_source")
            .agg(
                F.coalesce(F.min(F.when(~fits, F.col("bucket"))), F.max("bucket") + 1).alias("edge"),
                F.coalesce(F.max(F.when(fits, F.col("total"))), F.lit(0)).alias("used"),
            )
        )
        state = (
            state.join(edge, F.col("source").eqNullSafe(F.col("_source")), "left")
            .withColumn("edge", F.coalesce("edge", F.shiftleft("prefix", LEVEL_BITS)))
            .withColumns({"prefix": F.col("edge"), "left": F.col("left") - F.coalesce("used", F.lit(0))})
            .drop("_source", "edge", "used")
        )
        state = materialize(state, "thresholds")
    return state.withColumnRenamed("prefix", "threshold").drop("left", "budget", "weight")
