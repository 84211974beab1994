"""Mix sources to target token weights by entropy balancing.

Every document gets a rate between 0 and ``max_copies``: how often the mix
repeats it on average.  Among all rates whose words add up to each source's
target, the ones closest in entropy to "take everything once" are wanted.
Their convex dual has one multiplier per source, and a document of ``size``
words then has the exponentially tilted rate

    max_copies / (1 + (max_copies - 1) * exp(-multiplier * size / scale))

Newton steps find all multipliers at once.  Each step is one aggregate over the
number of documents per source and size, so the texts are not read again.
Rates are then rounded to whole copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxwright.llm.common import count_words, stored

# Rounding thresholds tried per source.
LEVELS = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float], max_copies: int) -> DataFrame:
    """Words wanted per source: ``_bw_source, source_size, scale, target``.

    Sources in code point order (null last) take the weights in turn.  A target
    stops at ``max_copies`` times the source; the excess is shared again by
    weight until no target is above.  ``sizes`` has ``_bw_source, _bw_size, n``.
    """
    words = F.col("_bw_size") * F.col("n")
    # One row per source, so ranking them in one task is cheap.
    rank = F.row_number().over(Window.orderBy(F.col("_bw_source").asc_nulls_last()))
    pick = F.array(*[F.lit(float(w)) for w in weights])
    sources = stored(
        sizes.groupBy("_bw_source").agg(F.sum(words).alias("source_size"),
                                        F.sum(words * F.col("_bw_size").cast("double")).alias("squares"))
        .select("_bw_source", "source_size",
                F.when(F.col("source_size") > 0, F.col("squares") / F.col("source_size")).otherwise(1.0)
                .alias("scale"),
                pick[(rank - 1) % len(weights)].alias("weight")), "sources")
    cap = F.col("source_size").cast("double") * max_copies
    level, capped = None, -1
    while True:
        full = F.lit(False) if level is None else F.col("weight") * level >= cap
        row = sources.agg(F.sum("source_size"), F.sum(F.when(full, cap).otherwise(0.0)),
                          F.sum(F.when(full, 0.0).otherwise(F.col("weight"))), F.sum(full.cast("int"))).first()
        total, at_cap, open_weight, n_capped = row
        if not total or not open_weight or n_capped == capped:
            break
        level, capped = (total - at_cap) / open_weight, n_capped
    target = cap if level is None else F.least(cap, F.col("weight") * level)
    return sources.select("_bw_source", "source_size", "scale", target.alias("target"))


def _rate(multiplier: Column, size: Column, scale: Column, max_copies: int) -> Column:
    return max_copies / (1 + (max_copies - 1) * F.exp(-multiplier * size / scale))


def _rounding(size: Column, draw: Column, multiplier: Column, scale: Column, max_copies: int) -> tuple[Column, Column]:
    """Whole copies of a document before thresholds, and the level of its remainder."""
    rate = F.when(multiplier == float("inf"), float(max_copies)).otherwise(
        _rate(multiplier, size, scale, max_copies) + draw)
    whole = F.when(size == 0, 0).otherwise(F.least(F.lit(max_copies), F.floor(rate)))
    return whole, F.floor((rate - F.floor(rate)) * LEVELS).cast("int")


def balance(sizes: DataFrame, targets: DataFrame, max_copies: int, tolerance: float = 1e-5,
            max_steps: int = 80) -> DataFrame:
    """Add the dual ``multiplier`` of every source to ``targets``.

    A source whose target is all of ``max_copies`` has an infinite multiplier;
    one without words has 0.  Newton steps are kept inside the interval known
    to hold the solution.  The multipliers are rounded so that sums taken in
    another order give the same mix.
    """
    cap = F.col("source_size") * float(max_copies)
    fixed = (F.when(F.col("source_size") == 0, 0.0)
             .when(F.col("target") >= cap * (1 - 1e-9), F.lit(float("inf"))))
    state = targets.select("*", fixed.alias("fixed"), F.lit(0.0).alias("x"), F.lit(float("-inf")).alias("low"),
                           F.lit(float("inf")).alias("high"))
    for _ in range(max_steps):
        rate = _rate(F.col("x"), F.col("_bw_size"), F.col("scale"), max_copies)
        taken = F.col("n") * F.col("_bw_size") * rate
        keys = [c for c in state.columns if c != "_bw_source"]
        joined = sizes.withColumnRenamed("_bw_source", "_bw_from").join(
            state, F.col("_bw_from").eqNullSafe(F.col("_bw_source")))
        sums = joined.groupBy("_bw_source", *keys).agg(
            (F.sum(taken) - F.first("target")).alias("gap"),
            F.sum(taken * F.col("_bw_size") / F.col("scale") * (1 - rate / max_copies)).alias("slope"))
        low = F.when(F.col("gap") <= 0, F.col("x")).otherwise(F.col("low"))
        high = F.when(F.col("gap") > 0, F.col("x")).otherwise(F.col("high"))
        reach = 1 + 2 * F.abs(F.col("x"))
        step = F.greatest(-reach, F.least(reach, F.col("gap") / F.greatest(F.col("slope"), F.lit(1e-300))))
        newton = F.col("x") - step
        done = F.col("fixed").isNotNull() | (F.abs(F.col("gap")) <= F.col("target") * tolerance)
        moved = (F.when(done, F.col("x"))
                 .when((newton > low) & (newton < high), newton).otherwise((low + high) / 2))
        state = sums.select("_bw_source", "source_size", "scale", "target", "fixed", moved.alias("x"),
                            low.alias("low"), high.alias("high"), done.alias("done")).checkpoint()
        settled = state.agg(F.min("done")).first()[0]
        state = state.drop("done")
        if settled is None or settled:
            break
    return state.select("_bw_source", "source_size", "scale", "target",
                        F.coalesce("fixed", F.round("x", 7)).alias("multiplier"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_copies: int = 3,
                doc_id: str = "doc_id", text: str = "text", source: str = "source",
                out: str = "mix") -> DataFrame:
    """Add ``out``: struct ``size, source_size, target, copies``.

    ``copies`` (0 to ``max_copies``) is how often the mix takes the document.
    A fixed hash of the document id spreads the rounding; one threshold per
    source then moves until its words are nearest to the target.  Null and
    blank texts have size 0 and are never taken.  Null sources are one source.
    Repeated rows are separate documents that get the same number of copies.
    An empty table gives an empty result.
    """
    sized = docs.select("*", count_words(F.col(text)).alias("_bw_size"), F.col(source).alias("_bw_from"),
                        (F.pmod(F.xxhash64(F.col(doc_id), F.lit("mix")), F.lit(1 << 40)) / float(1 << 40))
                        .alias("_bw_draw"))
    # The hash that spreads rounding is kept beside the sizes: one narrow table
    # serves the Newton steps and the choice of thresholds.
    narrow = stored(sized.select(F.col("_bw_from").alias("_bw_source"), "_bw_size", "_bw_draw"), "sizes")
    sizes = stored(narrow.groupBy("_bw_source", "_bw_size").agg(F.count(F.lit(1)).alias("n")), "size-counts")
    sources = balance(sizes, source_targets(sizes, weights, max_copies), max_copies)

    whole, level = _rounding(F.col("_bw_size"), F.col("_bw_draw"), F.col("multiplier"), F.col("scale"), max_copies)
    same_source = narrow.withColumnRenamed("_bw_source", "_bw_from").join(
        sources, F.col("_bw_from").eqNullSafe(F.col("_bw_source")))
    levels = (same_source.select("_bw_source", "target", "_bw_size", whole.alias("whole"), level.alias("level"))
              .groupBy("_bw_source", "target", "level")
              .agg(F.sum(F.col("whole") * F.col("_bw_size")).alias("taken"),
                   F.sum(F.when(F.col("whole") < max_copies, F.col("_bw_size")).otherwise(0)).alias("can_add"),
                   F.sum(F.when(F.col("whole") > 0, F.col("_bw_size")).otherwise(0)).alias("can_drop")))
    of_source = Window.partitionBy("_bw_source")
    missing = F.col("target") - F.sum("taken").over(of_source)
    added = F.sum("can_add").over(of_source.orderBy(F.col("level").desc()))
    dropped = F.sum("can_drop").over(of_source.orderBy("level"))
    near = levels.select("_bw_source", "level", missing.alias("missing"), added.alias("added"),
                         dropped.alias("dropped"))
    misses = near.select(
        "_bw_source",
        F.when((F.col("missing") > 0) & (F.abs(F.col("missing") - F.col("added")) < F.col("missing")),
               F.struct(F.abs(F.col("missing") - F.col("added")), F.col("level"))).alias("add"),
        F.when((F.col("missing") < 0) & (F.abs(F.col("missing") + F.col("dropped")) < -F.col("missing")),
               F.struct(F.abs(F.col("missing") + F.col("dropped")), F.col("level"))).alias("drop"))
    thresholds = misses.groupBy(F.col("_bw_source").alias("_bw_of")).agg(
        F.min("add")["level"].alias("add_from"), F.min("drop")["level"].alias("drop_to"))
    plan = stored(sources.join(thresholds, F.col("_bw_of").eqNullSafe(F.col("_bw_source"))).drop("_bw_of"), "mix-plan")
    plan = plan.select(F.struct("*").alias("_bw_plan"))

    def planned(name: str) -> Column:
        return F.col("_bw_plan")[name]

    whole, level = _rounding(F.col("_bw_size"), F.col("_bw_draw"), planned("multiplier"), planned("scale"), max_copies)
    copies = (F.when(F.col("_bw_size") == 0, 0)
              .when(level >= planned("add_from"), F.least(F.lit(max_copies), whole + 1))
              .when(level <= planned("drop_to"), F.greatest(F.lit(0), whole - 1))
              .otherwise(whole).cast("int"))
    kept = [c for c in docs.columns if c.lower() != out.lower()]
    return (sized.join(plan, F.col("_bw_from").eqNullSafe(planned("_bw_source")))
            .select(*[F.col(f"`{c}`") for c in kept],
                    F.struct(F.col("_bw_size").alias("size"), planned("source_size").alias("source_size"),
                             planned("target").alias("target"), copies.alias("copies")).alias(out)))
