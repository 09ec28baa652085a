"""Mix sources to target weights by weighted sampling without replacement.

Each source gets a target number of words from its weight. A source whose target holds
its size once or more gives whole epochs first; the rest of its budget goes to sampled
documents. Every document draws an exponential key divided by its quality weight
(Efraimidis and Spirakis): in ascending key order, the documents of a source are a
weighted sample without replacement, taken up to the prefix whose words come nearest to
the budget.

A source may hold most of the corpus, so its documents are never sorted in one task: sums
over narrow ranges of the key find the range where the budget ends, and only that range is
sorted. Keys come from a hash of the id, so reruns agree.

Defined cases: null texts have no words; a null source is a source of its own, the last;
documents without words are never taken; rows with equal ids draw equal keys and are taken
together; so do rows with null ids and equal texts; a missing, null, non-positive or non-finite quality weight counts as 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lathe.llm.store import stored
from lathe.runtime import table

WORD = r"[^\x20\x09-\x0D]+"
# A range of the key holds about this many documents, at most twice as many.
RANGE_DOCUMENTS = 20_000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: float) -> DataFrame:
    """Targets for a table of ``source`` and ``source_size``.

    Sources in code point order, null last, take the weights in turn and split ``share``
    times all words by them. No target exceeds ``max_repeats`` times the source's size;
    what is over goes to the others by weight. That is the level ``l`` at which
    min(limit, weight * l) adds up to the total, found over sources ordered by the level
    at which each reaches its limit.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    below = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn % len(weights) + 1).cast("int"))
    levels = (
        sizes.withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("spent", F.coalesce(F.sum("limit").over(below), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(below), F.lit(0.0)))
        # The level if this source and all after it stay below their limits.
        .withColumn("level", (F.col("total") - F.col("spent")) / F.col("open"))
    )
    # Counting a source as full that isn't lowers the level, so the largest is right.
    found = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return levels.select(
        "source", "source_size",
        F.least("limit", F.coalesce(F.col("weight") * found, F.col("limit"))).alias("target"),
    )


def with_ranges(keyed: DataFrame, range_documents: int = RANGE_DOCUMENTS) -> DataFrame:
    """``keyed`` (key, weight_class) with ``range``, which ascends with the key.

    Keys of weight w are exponential with rate w, so the distribution of all keys is the
    mean of those of the weights. Weights count by their powers of two, which makes a range
    at most twice as full as the others.
    """
    classes = sorted(tuple(r) for r in keyed.groupBy("weight_class").count().collect())
    total = sum(n for _, n in classes)
    below = sum((F.lit(-n / total) * F.expm1(F.col("key") * F.lit(-(2.0**c))) for c, n in classes), F.lit(0.0))
    return keyed.withColumn("range", F.floor(below * max(16, total // range_documents)))


def mix(
    documents: DataFrame, weights: Sequence[float], share: float = 1.5, max_repeats: float = 2.0, seed: int = 0,
    labels: DataFrame | None = None,
) -> DataFrame:
    """How often the mix takes each document.

    ``documents`` has doc_id, source, text and, if wanted, quality_weight; ``labels``
    (doc_id, quality) give the quality weights instead. Returns doc_id, source, mark (a
    hash of the text), size (words), source_size, target (words of its source), times and
    taken.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    given = F.col("quality_weight") if "quality_weight" in documents.columns else F.lit(1.0)
    # Texts are counted first, so that the join with the labels doesn't move them.
    counted = documents.select("doc_id", "source", F.xxhash64("text").alias("mark"), size.alias("size"), given.cast("double").alias("quality_weight"))
    if labels is not None:
        counted = quality_weights(counted, labels)
    quality = F.col("quality_weight")
    quality = F.when((quality > 0) & (quality < float("inf")), quality).otherwise(1.0)
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("mark"))), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    sized = stored(
        counted.select("doc_id", "source", "mark", "size", (-F.log(uniform) / quality).alias("key"), F.floor(F.log2(quality)).cast("int").alias("weight_class")),
        "mix-sizes",
    )
    sums = stored(
        source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")).drop("n"), weights, share, max_repeats)
        .withColumn("epochs", F.floor(F.try_divide("target", "source_size")))
        .withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size")),
        "mix-targets",
    )
    placed = with_ranges(sized)
    up_to = Window.partitionBy("source").orderBy("range")
    totals = placed.groupBy("source", "range").agg(F.sum("size").alias("words"))
    last = (
        totals.withColumn("before", F.sum("words").over(up_to) - F.col("words"))
        .join(sums.select(F.col("source").alias("of"), "budget"), F.col("source").eqNullSafe(F.col("of")))
        .where("before <= budget and budget < before + words").select("of", "range", "before", "budget")
    )
    in_order = Window.partitionBy("of").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    # The nearest prefix ends with the last document whose middle lies within the budget.
    ends = (
        placed.join(last.withColumnRenamed("range", "last_range"), F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("last_range")))
        .withColumn("middle", F.col("before") + F.coalesce(F.sum("size").over(in_order), F.lit(0)) + F.col("size") / 2)
        .groupBy("of", "last_range")
        .agg(F.max(F.when(F.col("middle") <= F.col("budget"), F.col("key"))).alias("last_key"))
    )
    # One row per source; stored, its size is known and Spark can choose to broadcast it.
    limits = stored(
        sums.join(ends, F.col("source").eqNullSafe(F.col("of")), "left").select(
            F.col("source").alias("of_source"), "source_size", "target", "epochs", "last_range", "last_key"
        ),
        "mix-limits",
    )
    chosen = (F.col("range") < F.col("last_range")) | (F.col("key") <= F.col("last_key"))
    times = F.when(F.col("size") == 0, 0).otherwise(F.col("epochs") + F.coalesce(chosen, F.lit(False)).cast("long"))
    return (
        placed.join(limits, F.col("source").eqNullSafe(F.col("of_source")))
        .withColumn("times", times)
        .select("doc_id", "source", "mark", "size", "source_size", "target", "times", (F.col("times") * F.col("size")).alias("taken"))
    )


def quality_weights(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` with quality_weight: 2 for a good label, 0.5 for a poor one, else 1."""
    rated = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("rated_id")).agg(F.min("quality").alias("rating"))
    weight = F.when(F.col("rating") == 1, 2.0).when(F.col("rating") == 0, 0.5).otherwise(1.0)
    return documents.drop("quality_weight").join(rated, F.col("doc_id") == F.col("rated_id"), "left").withColumn("quality_weight", weight).drop("rated_id", "rating")


SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def mixing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes from each document, by source and quality."""
    documents, labels = (table(spark, tables_dir, t) for t in ("documents", "labels"))
    return mix(documents, SOURCE_WEIGHTS, labels=labels).select(
        "doc_id", "size", "source_size", "target", "taken", "times"
    )


def mixed(
    documents: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, share: float = 1.5, labels: DataFrame | None = None
) -> DataFrame:
    """The documents of a mix, columns unchanged, each as often as the mix takes it."""
    row = [F.col(c).alias(f"_{c}") for c in ("doc_id", "source", "mark")]
    times = mix(documents, weights, share, labels=labels).groupBy(*row).agg(F.max("times").alias("_times"))
    repeated = F.explode(F.sequence(F.lit(1), F.col("_times").cast("int")))
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & F.col("source").eqNullSafe(F.col("_source")) & (F.xxhash64("text") == F.col("_mark"))
    return (
        documents.join(times.where("_times > 0"), same)
        .withColumn("_copy", repeated).select(*(documents[c] for c in documents.columns))
    )
