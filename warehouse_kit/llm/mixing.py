"""Mixing sources to target weights with hash thresholds.

Every document has a fixed pseudo-random key.  A source contributes whole epochs of its documents,
and for the rest of its budget those whose key lies below a threshold.  Thresholds are found from
histograms of words per source and key range; each round looks only into the range that holds the
threshold.  Nothing is sorted, and a larger budget always takes a superset of a smaller one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from warehouse_kit.llm.storage import small_side, stored
from warehouse_kit.operators.keys import assign_dense_keys
from warehouse_kit.tables import read_table

#: Weights given to the sources in the order of their names, repeating.
WEIGHTS = (1, 2, 3)
#: Times a source may be repeated at most.
MAX_EPOCHS = 3

#: Keys have 63 bits.  Histograms split them by these leading bits, then by all.
_KEY_SHIFTS = (51, 39, 27, 0)


def word_count(text: Column) -> Column:
    """Words between white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _same_source(left: DataFrame, right: DataFrame) -> Column:
    return left["source"].eqNullSafe(right["source"])


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to a stored table of ``source, source_size``.

    All sizes together are shared by weight.  Where a share exceeds ``max_epochs`` times the source,
    it stops there and the excess is shared among the others, again by weight.
    """
    named = assign_dense_keys(sizes.where(F.col("source").isNotNull()).select("source"), "source", "rank")
    last = F.lit(named.count() + 1).cast("long")
    ranked = sizes.join(named, "source", "left").withColumn("rank", F.coalesce("rank", last))
    cycle = F.array(*map(F.lit, weights))
    ranked = stored(
        ranked.select(
            "source", "source_size",
            F.element_at(cycle, (F.col("rank") - 1).cast("int") % len(weights) + 1).cast("double").alias("weight"),
            (F.col("source_size") * float(max_epochs)).alias("most"),
        ),
        "mix-sources",
    )
    level = 0.0
    while True:
        capped = F.col("most") <= F.col("weight") * level
        left, weight = ranked.select(
            F.sum("source_size") - F.coalesce(F.sum(F.when(capped, F.col("most"))), F.lit(0.0)),
            F.sum(F.when(~capped, F.col("weight"))),
        ).first()
        now = left / weight if weight else level
        if now <= level * (1 + 1e-12):
            break
        level = now
    return ranked.select("source", "source_size", F.least("most", F.col("weight") * level).alias("target"))


def budget_thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """``source, threshold``: documents with a lower ``key`` hold about ``budget`` words of the source.

    ``budgets`` has ``source, budget`` with budgets below the source's size.  The document at the
    threshold is taken if that comes closer to the budget.
    """
    state = budgets.select("source", F.col("budget").alias("left"), F.lit(0).cast("long").alias("range"))
    parent = 63
    for shift in _KEY_SHIFTS:
        state = small_side(stored(state, "mix-ranges"))
        inside = _same_source(sized, state) & (F.shiftright(sized["key"], parent) == state["range"])
        histogram = (
            sized.join(state, inside)
            .groupBy(sized["source"], F.shiftright("key", shift).alias("range"))
            .agg(F.sum("size").alias("words"), F.first("left").alias("left"))
        )
        upwards = Window.partitionBy("source").orderBy("range")
        running = histogram.withColumn("before", F.sum("words").over(upwards) - F.col("words"))
        state = running.where(
            (F.col("before") <= F.col("left")) & (F.col("before") + F.col("words") > F.col("left"))
        ).select("source", (F.col("left") - F.col("before")).alias("left"), "range", "words")
        parent = shift
    closer = (F.col("left") * 2 >= F.col("words")).cast("long")
    return state.select("source", (F.col("range") + closer).alias("threshold"))


def mix_key(doc_id: Column) -> Column:
    """Pseudo-random 63-bit number of a document, the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(doc_id), 1)


def _sizes(documents: DataFrame) -> DataFrame:
    size = word_count(F.col("text")).alias("size")
    return stored(documents.select("doc_id", "source", size, mix_key(F.col("doc_id")).alias("key")), "mix-sizes")


def mix_plan(sized: DataFrame) -> DataFrame:
    """Per source its ``source_size, target``, whole ``epochs`` and the ``threshold`` below which keys count once more."""
    sizes = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "mix-totals")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = stored(source_targets(sizes).withColumn("epochs", epochs.cast("long")), "mix-targets")
    budgets = targets.select("source", (F.col("target") - F.col("epochs") * F.col("source_size")).alias("budget"))
    thresholds = budget_thresholds(sized, budgets)
    plan = targets.join(thresholds, _same_source(targets, thresholds), "left").drop(thresholds["source"])
    return small_side(stored(plan, "mix-plan"))


def mix_sources(documents: DataFrame) -> DataFrame:
    """How often the mix takes each document: ``doc_id, size, source_size, target, copies, taken``.

    ``size`` counts words, ``taken`` those of all copies.  Null sources form a source of their own,
    documents without words take part with size 0, and equal ids are taken or left together.
    """
    sized = _sizes(documents)
    plan = mix_plan(sized)
    copies = F.col("epochs") + F.coalesce((F.col("key") < F.col("threshold")).cast("long"), F.lit(0))
    mixed = sized.join(plan, _same_source(sized, plan)).withColumn("copies", copies)
    return mixed.select(
        "doc_id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix over the whole ``documents`` table: words taken of every document and its source's target."""
    return mix_sources(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def mixed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of the mix, each as often as it is taken; those it leaves out are gone."""
    plan = mix_plan(_sizes(docs)).select(F.col("source").alias("_source"), "epochs", "threshold")
    plan = plan.select("_source", F.struct("epochs", "threshold").alias("_plan"))
    copies = F.col("_plan.epochs") + F.coalesce((mix_key(docs["doc_id"]) < F.col("_plan.threshold")).cast("long"), F.lit(0))
    repeated = F.explode(F.sequence(F.lit(1).cast("long"), copies)).alias("_copy")
    mixed = docs.join(plan, docs["source"].eqNullSafe(F.col("_source"))).where(copies > 0)
    return mixed.select(*(docs[c] for c in docs.columns), repeated).drop("_copy")
