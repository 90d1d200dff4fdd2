"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a shuffled order, offered once and then once more. A
document copy finishes at the virtual time (words of its source up to and including it) / (the
source's target). Taking copies in order of finish time up to the total budget serves all sources
in proportion to their targets at every moment, so any prefix of the mix is balanced too.

The order inside a source is a hash, so the mix boils down to one cut per source and pass: a
document is taken when its hash is at or below the cut. Finding the cuts sums bounded slices of the
order; no task ever holds a whole source. Applying them needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statloom.llm.words import word_count
from statloom.session import ensure_checkpoint_dir

SHARES = (5, 2, 1)
SLICE_ROWS = 20_000


def source_targets(by_source: DataFrame, shares: tuple[int, ...] = SHARES, budget: float = 1.5,
                   repeats: int = 2) -> DataFrame:
    """Add ``target`` to (source, source_size): shares of ``budget`` times all words.

    Sources take ``shares`` in turn, in code point order with null last. No target passes
    ``repeats`` times its source's size; what is above goes to the others by share. That is the
    water level at which the capped shares add up to the budget: with sources ordered by
    cap / share, the level found at each source only falls once it lies below the source's own
    ratio, so it is the highest of those.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    every = Window.partitionBy()
    filled = Window.orderBy("ratio", F.col("source").isNull(), "source")
    turn = ((F.row_number().over(order) - 1) % len(shares)).cast("int")
    return (
        by_source.withColumn("share", F.element_at(F.array(*map(F.lit, shares)), turn + 1).cast("double"))
        .withColumn("cap", F.lit(float(repeats)) * F.col("source_size"))
        .withColumn("ratio", F.col("cap") / F.col("share"))
        .withColumn("left", F.lit(budget) * F.sum("source_size").over(every)
                    - F.coalesce(F.sum("cap").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("share").over(filled.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(every))
        .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("share"), F.col("cap"))))
        .select("source", "source_size", "target")
    )


def _running(df: DataFrame, keys: list[str], slice_col: str, order: list, value: str, name: str) -> DataFrame:
    """Running sum of ``value`` within ``keys``: inside each slice, plus the sums of earlier slices."""
    earlier = Window.partitionBy(*keys).orderBy(slice_col).rowsBetween(Window.unboundedPreceding, -1)
    starts = df.groupBy(*keys, slice_col).agg(F.sum(value).alias("_sum")).withColumn(
        "_start", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
    starts = starts.select(*(F.col(k).alias(f"_{k}") for k in keys), F.col(slice_col).alias("_slice"), "_start")
    inside = Window.partitionBy(*keys, slice_col).orderBy(*order).rangeBetween(Window.unboundedPreceding, 0)
    same = F.col(slice_col) == F.col("_slice")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return (df.withColumn(name, F.sum(value).over(inside)).join(starts, same)
            .withColumn(name, F.col(name) + F.col("_start")).drop("_slice", "_start", *(f"_{k}" for k in keys)))


def mix_sources(docs: DataFrame, size: Column | None = None, source: str = "source", key: Column | None = None,
                shares: tuple[int, ...] = SHARES, budget: float = 1.5, seed: int = 17) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` (0, 1 or 2) to every document.

    ``size`` defaults to the number of words in ``text``. ``key`` tells documents apart in the
    shuffled order (default: ``doc_id`` and ``text``); rows alike in key share their fate, so runs
    agree. Null sources are one source. Documents without words cost nothing; their copies follow
    their place in the order. Columns with the added names are replaced; all others stay.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    key = F.xxhash64(F.lit(seed), "doc_id", "text") if key is None else key
    size = word_count(F.col("text")) if size is None else size
    sized = docs.select(F.col(source).alias("source"), size.alias("size"), key.alias("at")).checkpoint()
    by_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    rows = by_source.select("source", F.col("rows"))
    targets = source_targets(by_source.select("source", "source_size"), shares, budget)
    targets = (targets.alias("t").join(rows.alias("r"), F.col("t.source").eqNullSafe(F.col("r.source")))
               .select("t.*", "r.rows").checkpoint())

    # Order within each source, in slices of about SLICE_ROWS rows.
    place = F.col("at") / F.lit(2.0**64) + 0.5
    queued = sized.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        "s.*", "t.source_size", "t.target", F.floor(place * F.ceil(F.col("t.rows") / SLICE_ROWS)).alias("slice"))
    queued = _running(queued.where("target > 0"), ["source"], "slice", ["at"], "size", "upto")
    copies = queued.select("source", "at", "size", F.explode(F.array(
        *(F.struct(F.lit(n).alias("copy"), ((F.col("upto") + F.lit(n) * F.col("source_size")) / F.col("target")).alias("finish"))
          for n in (0, 1)))).alias("c")).select("source", "at", "size", "c.*").checkpoint()

    # One order over all sources, cut at the budget.
    total = sized.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("words"), F.count(F.lit(1)).alias("rows")).first()
    ordered = copies.withColumn("slice", F.floor(F.col("finish") * F.lit(max(1, total.rows // SLICE_ROWS))))
    served = _running(ordered, [], "slice", ["finish"], "size", "served")
    cuts = served.where(F.col("served") <= F.lit(budget * total.words + 0.5)).groupBy("source").agg(
        F.max(F.when(F.col("copy") == 0, F.col("at"))).alias("cut0"), F.max(F.when(F.col("copy") == 1, F.col("at"))).alias("cut1"))
    plan = targets.alias("t").join(cuts.alias("c"), F.col("t.source").eqNullSafe(F.col("c.source")), "left").select(
        F.struct(F.col("t.source").alias("source"), "t.source_size", "t.target", "c.cut0", "c.cut1").alias("_plan")).checkpoint()

    out = docs.withColumns({"size": size, "_at": key})
    taken = sum(F.coalesce((F.col("_at") <= F.col(f"_plan.cut{n}")).cast("int"), F.lit(0)) for n in (0, 1))
    return (out.join(plan, F.col(source).eqNullSafe(F.col("_plan.source")), "left")
            .withColumns({"source_size": F.col("_plan.source_size"), "target": F.col("_plan.target"), "copies": taken})
            .drop("_plan", "_at"))
