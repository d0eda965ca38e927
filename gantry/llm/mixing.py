"""Mixing sources to target weights without sorting documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gantry.llm.store import saved
from gantry.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
#: A document's hash has LEVELS digits of DIGIT bits.
DIGIT, LEVELS = 14, 3


def _place() -> Column:
    """A hash that orders the documents of a source at random; a larger budget takes a superset."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - DIGIT * LEVELS)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Share the sum of all sizes among sources by weight: ``source``, ``source_size``, ``target``.

    Sources in code point order, null last, weigh ``weights``, repeating.  No
    target exceeds ``most`` times its source's size; the excess goes to the
    others by weight.  ``sizes`` has one row per source.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    shares = sizes.select(
        "source", "source_size", (F.col("source_size") * most).cast("double").alias("cap"),
        F.get(F.array(*map(F.lit, weights)), F.pmod(turn, F.lit(len(weights)))).alias("weight"),
    )
    # Sources fill up in the order of cap per weight. Level: what one weight gets if all before are full.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = shares.withColumn("level", (F.sum("source_size").over(everything) - full) / open_weight)
    holds = F.when(F.col("cap") >= F.col("level") * F.col("weight"), F.col("cap") / F.col("weight"))
    final = F.min_by("level", holds).over(everything)
    target = F.least("cap", F.coalesce(final * F.col("weight"), F.col("cap")))
    return levels.select("source", "source_size", target.alias("target"))


def budget_thresholds(documents: DataFrame, targets: DataFrame) -> DataFrame:
    """Find how often each source is taken whole, and below which hash its documents are taken once more.

    ``documents`` has ``source``, ``size`` and ``place``.  Sizes are summed by
    source and leading digit of the hash; the digit where the budget runs out is
    then refined alone, until one hash value is left, which is taken if that
    comes nearer to the target.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = saved(
        targets.withColumn("copies", whole.cast("int"))
        .withColumn("rest", F.col("target") - F.col("copies") * F.col("source_size"))
        .withColumn("below", F.lit(0).cast("long")),
        "mix-targets",
    )
    for level in reversed(range(LEVELS)):
        edge = state.select(F.col("source").alias("of"), "rest", "below")
        digits = F.shiftright("place", level * DIGIT)
        inside = documents.join(edge, F.col("source").eqNullSafe(F.col("of"))).where(
            F.shiftright("place", (level + 1) * DIGIT) == F.col("below")
        )
        sums = inside.groupBy("of", digits.alias("digits")).agg(F.sum("size").alias("size"), F.first("rest").alias("rest"))
        upto = F.sum("size").over(Window.partitionBy("of").orderBy("digits"))
        cut = (
            sums.withColumn("upto", upto).where(F.col("upto") > F.col("rest")).groupBy("of")
            .agg(F.min(F.struct("digits", "upto", "size")).alias("cut"))
        )
        left = F.col("rest") - (F.col("cut.upto") - F.col("cut.size"))
        if level:
            moved = {"rest": left, "below": F.col("cut.digits")}
        else:
            moved = {"rest": left, "below": F.col("cut.digits") + (left * 2 >= F.col("cut.size")).cast("int")}
        joined = state.join(cut, F.col("source").eqNullSafe(F.col("of")), "left")
        # Without a cut the source has no size, or none of it is wanted: nothing more is taken.
        state = saved(
            joined.select(
                "source", "source_size", "target", "copies",
                *(F.when(F.col("cut").isNotNull(), value).otherwise(F.lit(0)).cast(kind).alias(name)
                  for (name, value), kind in zip(moved.items(), ("double", "long"))),
            ),
            "mix-targets",
        )
    return state.drop("rest")


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """How often the mix takes each document: its row as ``row``, and ``size``, ``source_size``, ``target``, ``copies``.

    A size is the number of words.  Each source's taken words lie within half a
    document of its target, unless rows repeat: rows with equal id and text are
    taken alike.  Null texts have size 0.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select("source", size.alias("size"), _place().alias("place"))
    sized = saved(sized, "mix-sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    limits = budget_thresholds(sized, targets).withColumnRenamed("source", "of")
    rows = docs.select(F.struct("*").alias("row"), "source", size.alias("size"), _place().alias("place"))
    # In a source taken whole as often as allowed, only texts without words lie below the threshold.
    copies = F.least(F.col("copies") + (F.col("place") < F.col("below")).cast("int"), F.lit(most))
    return rows.join(limits, F.col("source").eqNullSafe(F.col("of"))).select(
        "row", "size", "source_size", "target", copies.alias("copies")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: some not at all, others up to three times."""
    rows = mix(docs).where("copies > 0")
    return rows.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of all documents takes from each, against its source's target."""
    rows = mix(read_table(spark, folder, "documents"))
    taken = F.col("size") * F.col("copies")
    return rows.select(
        F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target", taken.alias("taken"),
        F.col("row.source").alias("source"),
    )
