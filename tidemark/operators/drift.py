"""Distribution drift by Jensen-Shannon distance over shared equal-width bins.

Two samples of a numeric column, a base and a new one, are compared on one
shared range: ``lo`` and ``hi`` are the minimum and maximum over both samples
together, after dropping NULL, NaN and infinite values. The range is cut into
``bins`` equal-width bins with edges ``e_i = lo + i * ((hi - lo) / bins)`` and
``e_bins = hi``. Value ``x`` falls into bin ``i`` when ``e_i <= x < e_(i+1)``;
the last bin also holds ``hi``, so a constant column lands wholly in it. Each
side's counts, divided by its own total, give ``p`` and ``q``; the distance is
``sqrt(0.5 * sum p ln(p/m) + 0.5 * sum q ln(q/m))`` with ``m = (p + q) / 2``,
natural logarithms, and a zero probability adding nothing. It lies in
``[0, sqrt(ln 2)]``. A side without values gives a NULL distance, which never
reads as drift.

Data layout: samples are long tables ``(group..., column, x)`` with an optional
weight ``w`` (rows already counted). Values are first reduced to distinct
``(group, column, x)`` rows with per-side counts; ranges and bins are computed
on that reduced table, so the shuffle carries distinct values, not rows, and a
hot group or a hot value costs one row. The reduced table is checkpointed
once, so each input is scanned once however many branches read it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.values import is_usable
from tidemark.operators.chance import chances, divergence
from tidemark.operators.prefix import weight_below
from tidemark.session import materialize

BINS = 49
THRESHOLD = 0.1


def long_values(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per input row and column: ``(keep..., column, x)``, ``x`` a double."""
    wide = df.select(*keep, *[F.col(c).cast("double").alias(c) for c in cols])
    return wide.unpivot(list(keep), list(cols), "column", "x")


def bin_edge(i: Column, lo: Column, hi: Column, bins: int = BINS) -> Column:
    """Edge ``i`` of ``bins`` equal-width bins over ``[lo, hi]``; the last edge is ``hi``."""
    step = (hi - lo) / F.lit(float(bins))
    return F.when(i >= F.lit(bins), hi).otherwise(i.cast("double") * step + lo)


def bin_index(x: Column, lo: Column, hi: Column, bins: int = BINS) -> Column:
    """The bin of ``x`` by explicit edge comparison.

    ``floor((x - lo) / step)`` can land one bin off next to an edge, so the
    estimate is moved down when ``x`` lies below its bin's lower edge and up
    when it reaches the next edge (except in the last, closed bin).
    """
    step = (hi - lo) / F.lit(float(bins))
    raw = F.floor((x - lo) / step)
    guess = F.when(step <= F.lit(0.0), F.lit(bins - 1)).otherwise(
        F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    ).cast("int")
    return (
        F.when(x < bin_edge(guess, lo, hi, bins), guess - 1)
        .when((guess < F.lit(bins - 1)) & (x >= bin_edge(guess + 1, lo, hi, bins)), guess + 1)
        .otherwise(guess)
    )


def _weight(df: DataFrame) -> Column:
    return F.col("w").cast("long") if "w" in df.columns else F.lit(1).cast("long")


def value_counts(base: DataFrame, new: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Distinct ``(group..., column, x)`` with ``nb`` and ``nn`` counts per side.

    Unusable values (NULL, NaN, infinite) are kept as one row with ``x`` NULL,
    so every group and column that has rows appears in the ranges.
    """
    g = list(group_cols)

    def tag(df: DataFrame, is_base: bool) -> DataFrame:
        w = _weight(df)
        x = F.when(is_usable("x"), F.col("x"))
        return df.select(
            *g,
            "column",
            x.alias("x"),
            (w if is_base else F.lit(0).cast("long")).alias("nb"),
            (F.lit(0).cast("long") if is_base else w).alias("nn"),
        )

    both = tag(base, True).unionByName(tag(new, False))
    return materialize(both.groupBy(*g, "column", "x").agg(F.sum("nb").alias("nb"), F.sum("nn").alias("nn")))


def shared_ranges(vals: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """``(group..., column, lo, hi, n_base, n_new)``; lo and hi NULL without values."""
    g = list(group_cols)
    usable = F.col("x").isNotNull()
    return vals.groupBy(*g, "column").agg(
        F.min("x").alias("lo"),
        F.max("x").alias("hi"),
        F.sum(F.when(usable, F.col("nb")).otherwise(F.lit(0))).alias("n_base"),
        F.sum(F.when(usable, F.col("nn")).otherwise(F.lit(0))).alias("n_new"),
    )


def _small(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    # Without groups there is one range row per listed column: a fixed, tiny table.
    return F.broadcast(df) if not group_cols else df


def bin_table(ranges: DataFrame, group_cols: Sequence[str] = (), bins: int = BINS) -> DataFrame:
    """``(group..., column, bin, bin_lo, bin_hi)`` for every range with values."""
    g = list(group_cols)
    b = F.col("bin")
    return (
        ranges.where(F.col("lo").isNotNull())
        .select(*g, "column", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
        .select(
            *g,
            "column",
            b.cast("int").alias("bin"),
            bin_edge(b, F.col("lo"), F.col("hi"), bins).alias("bin_lo"),
            bin_edge(b + 1, F.col("lo"), F.col("hi"), bins).alias("bin_hi"),
        )
    )


def binned_counts(vals: DataFrame, ranges: DataFrame, group_cols: Sequence[str] = (), bins: int = BINS) -> DataFrame:
    """Non-empty bins: ``(group..., column, bin, nb, nn)``."""
    g = list(group_cols)
    r = _small(ranges.select(*g, "column", "lo", "hi"), g)
    return (
        vals.where(F.col("x").isNotNull())
        .join(r, [*g, "column"])
        .withColumn("bin", bin_index(F.col("x"), F.col("lo"), F.col("hi"), bins))
        .groupBy(*g, "column", "bin")
        .agg(F.sum("nb").alias("nb"), F.sum("nn").alias("nn"))
    )


def histogram_table(
    vals: DataFrame, ranges: DataFrame, group_cols: Sequence[str] = (), bins: int = BINS
) -> DataFrame:
    """Every bin of every side, empty ones included: ``(group..., column, side, bin, n)``."""
    g = list(group_cols)
    grid = bin_table(ranges, g, bins).select(*g, "column", "bin")
    counts = binned_counts(vals, ranges, g, bins)
    full = grid.join(counts, [*g, "column", "bin"], "left")
    sides = F.explode(
        F.array(
            F.struct(F.lit("base").alias("side"), F.coalesce("nb", F.lit(0)).alias("n")),
            F.struct(F.lit("new").alias("side"), F.coalesce("nn", F.lit(0)).alias("n")),
        )
    )
    return full.select(*g, "column", "bin", sides.alias("s")).select(
        *g, "column", F.col("s.side").alias("side"), "bin", F.col("s.n").cast("long").alias("n")
    )


def shares_table(hist: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Each side's counts as shares of that side's total; NULL when the total is 0."""
    g = list(group_cols)
    side_total = F.sum("n").over(Window.partitionBy(*g, "column", "side"))
    return hist.select(*g, "column", "side", "bin", F.try_divide(F.col("n"), side_total).alias("share"))


def _js_term(n: Column, total: Column, m: Column) -> Column:
    p = F.try_divide(n.cast("double"), total.cast("double"))
    return F.when(n > 0, p * F.ln(p / m)).otherwise(F.lit(0.0))


def js_from_bins(counts: DataFrame, ranges: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """``(group..., column, js_distance)`` from per-bin counts ``nb``, ``nn``."""
    g = list(group_cols)
    r = _small(ranges.select(*g, "column", "n_base", "n_new"), g)
    joined = counts.join(r, [*g, "column"])
    p = F.try_divide(F.col("nb").cast("double"), F.col("n_base").cast("double"))
    q = F.try_divide(F.col("nn").cast("double"), F.col("n_new").cast("double"))
    m = (p + q) / F.lit(2.0)
    term = _js_term(F.col("nb"), F.col("n_base"), m) + _js_term(F.col("nn"), F.col("n_new"), m)
    return joined.groupBy(*g, "column").agg(
        F.sqrt(F.greatest(F.lit(0.5) * F.sum(term), F.lit(0.0))).alias("js_distance")
    )


def _verdicts(ranges: DataFrame, js: DataFrame, group_cols: Sequence[str], threshold: float) -> DataFrame:
    g = list(group_cols)
    both_sides = (F.col("n_base") > 0) & (F.col("n_new") > 0)
    dist = F.when(both_sides, F.coalesce(F.col("js_distance"), F.lit(0.0)))
    return (
        ranges.join(js, [*g, "column"], "left")
        .select(
            *g,
            "column",
            F.col("n_base").cast("long").alias("n_base"),
            F.col("n_new").cast("long").alias("n_new"),
            dist.alias("js_distance"),
        )
        .withColumn("drifted", F.coalesce(F.col("js_distance") > F.lit(threshold), F.lit(False)))
    )


def drift_verdicts(
    base: DataFrame,
    new: DataFrame,
    group_cols: Sequence[str] = (),
    bins: int = BINS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Per group and column: ``n_base, n_new, js_distance, drifted``.

    Both samples carry the group columns; each group gets its own shared range.
    ``drifted`` is true only when the distance is strictly above the threshold.
    """
    g = list(group_cols)
    vals = value_counts(base, new, g)
    ranges = shared_ranges(vals, g)
    counts = binned_counts(vals, ranges, g, bins)
    return _verdicts(ranges, js_from_bins(counts, ranges, g), g, threshold)


def drift_against_base(
    base: DataFrame,
    new: DataFrame,
    group_cols: Sequence[str],
    bins: int = BINS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Compare one ungrouped base sample with every group of the new sample: verdicts per group and column."""
    g = list(group_cols)
    ranges, counts = counts_against_base(base, new, g, bins)
    return _verdicts(ranges, js_from_bins(counts, ranges, g), g, threshold)


def counts_against_base(
    base: DataFrame, new: DataFrame, group_cols: Sequence[str], bins: int = BINS
) -> tuple[DataFrame, DataFrame]:
    """Ranges and per-bin counts ``nb``, ``nn`` of one ungrouped base sample against every group of the new one.

    Each group's range is shared between the base and that group only, so the
    base must be binned once per group. Instead of pairing base rows with
    groups, the base is reduced to distinct values with counts, and for every
    distinct bin edge the number of base values strictly below it is found by a
    running total (``weight_below``). A bin's base count is then the difference
    of its two edges' totals, and the last bin takes the rest. The work grows
    with distinct base values plus ``bins`` per group, never with their product.
    """
    g = list(group_cols)
    base_w = _weight(base)
    base_vals = materialize(base.where(is_usable("x")).groupBy("column", "x").agg(F.sum(base_w).alias("w")))
    base_stats = base_vals.groupBy("column").agg(
        F.min("x").alias("b_lo"), F.max("x").alias("b_hi"), F.sum("w").alias("n_base")
    )
    new_w = _weight(new)
    new_vals = materialize(
        new.groupBy(*g, "column", F.when(is_usable("x"), F.col("x")).alias("x")).agg(F.sum(new_w).alias("nn"))
    )
    new_stats = new_vals.groupBy(*g, "column").agg(
        F.min("x").alias("n_lo"),
        F.max("x").alias("n_hi"),
        F.sum(F.when(F.col("x").isNotNull(), F.col("nn")).otherwise(F.lit(0))).alias("n_new"),
    )
    # One row per listed column: a fixed, tiny table.
    ranges = new_stats.join(F.broadcast(base_stats), ["column"], "left").select(
        *g,
        "column",
        F.least("n_lo", "b_lo").alias("lo"),
        F.greatest("n_hi", "b_hi").alias("hi"),
        F.coalesce("n_base", F.lit(0)).alias("n_base"),
        F.col("n_new"),
    )
    comparable = ranges.where((F.col("n_base") > 0) & (F.col("n_new") > 0))

    new_counts = (
        new_vals.where(F.col("x").isNotNull())
        .join(comparable.select(*g, "column", "lo", "hi"), [*g, "column"])
        .withColumn("bin", bin_index(F.col("x"), F.col("lo"), F.col("hi"), bins))
        .groupBy(*g, "column", "bin")
        .agg(F.sum("nn").alias("nn"))
    )

    edges = bin_table(comparable, g, bins).select(*g, "column", "bin", F.col("bin_lo").alias("edge"))
    points = edges.select("column", F.col("edge").alias("x"), F.lit(0).cast("long").alias("w"))
    merged = points.unionByName(base_vals.select("column", "x", "w")).groupBy("column", "x").agg(
        F.sum("w").alias("w")
    )
    below = weight_below(merged, ["column"], "x", ["w"]).select(
        "column", F.col("x").alias("edge"), F.col("w_below").alias("below")
    )
    next_below = F.lead("below").over(Window.partitionBy(*g, "column").orderBy("bin"))
    base_counts = (
        edges.join(below, ["column", "edge"])
        .join(comparable.select(*g, "column", "n_base"), [*g, "column"])
        .select(
            *g,
            "column",
            "bin",
            (F.coalesce(next_below, F.col("n_base")) - F.col("below")).alias("nb"),
        )
    )
    counts = base_counts.join(new_counts, [*g, "column", "bin"], "full").select(
        *g,
        "column",
        "bin",
        F.coalesce("nb", F.lit(0)).alias("nb"),
        F.coalesce("nn", F.lit(0)).alias("nn"),
    )
    return ranges, counts


def verdicts_in_order(
    base: DataFrame, new: DataFrame, bins: int = BINS, threshold: float = THRESHOLD
) -> list[tuple[int, int, int, float | None, bool]]:
    """``(seq, n_base, n_new, js_distance, drifted)`` of every batch, when each drifted batch joins the base.

    ``base`` holds ``(x, w)`` and ``new`` ``(seq, x, w)``: values with their row
    counts. While batches lie within the base's range, all share its bins. So
    one job reduces each of them to its bin counts, and the order is followed on
    those. A batch outside the range is compared by values, together with all
    others outside it; only when such a batch drifts are the bins laid anew.
    """
    usable = F.when(is_usable("x"), F.col("x"))
    total = F.sum("w").cast("long").alias("w")
    distinct = lambda df: materialize(df.where(is_usable("x")).groupBy("x").agg(total))
    base, new = distinct(base), materialize(new.groupBy("seq", usable.alias("x")).agg(total))
    found: list[tuple[int, int, int, float | None, bool]] = []
    while True:
        span = base.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
        lo, hi = (F.lit(v).cast("double") for v in span)
        binned = bin_index(F.col("x"), lo, hi, bins).alias("bin")
        known = np.zeros(bins, np.int64)
        for r in base.groupBy(binned).agg(total).collect():  # one row per bin
            known[r.bin] = r.w
        rest = new.where(F.col("seq") > found[-1][0]) if found else new
        per_bin = rest.groupBy("seq", binned).agg(
            F.coalesce(F.sum(F.when(F.col("x").isNotNull(), F.col("w"))), F.lit(0)).alias("w"), F.min("x").alias("lo"), F.max("x").alias("hi")
        )
        batches = per_bin.groupBy("seq").agg(
            F.sum("w").alias("n"), F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.collect_list(F.struct("bin", "w")).alias("counts")
        )
        rows = sorted(batches.collect(), key=lambda r: r.seq)  # one row per batch, of a fixed size
        outside = [r.seq for r in rows if known.any() and r.n and (r.lo < span.lo or r.hi > span.hi)]
        joined: list[int] = []
        by_value: dict = {}
        for r in rows:
            n_base = int(known.sum())
            before, counts = known, np.zeros(bins, np.int64)
            if r.seq in outside:
                if r.seq not in by_value:
                    grown = base.unionByName(new.where(F.col("seq").isin(joined)).select("x", "w"))
                    left = new.where(F.col("seq").isin([s for s in outside if s >= r.seq]))
                    named = lambda df: df.withColumn("column", F.lit("x"))
                    _, compared = counts_against_base(named(grown), named(left), ["seq"], bins)
                    per_batch = compared.groupBy("seq").agg(F.collect_list(F.struct("bin", "nb", "nn")).alias("counts"))
                    by_value = {c.seq: c.counts for c in per_batch.collect()}
                before = np.zeros(bins, np.int64)
                for c in by_value[r.seq]:
                    before[c.bin], counts[c.bin] = c.nb, c.nn
            else:
                for c in r.counts:
                    counts[c.bin] = c.w
            distance = float(np.sqrt(max(divergence(before, counts), 0.0))) if n_base and r.n else None
            drifted = distance is not None and distance > threshold
            found.append((r.seq, n_base, r.n, distance, drifted))
            if drifted and r.seq in outside:
                base = distinct(base.unionByName(new.where(F.col("seq").isin([*joined, r.seq])).select("x", "w")))
                break
            if drifted:
                known, by_value = known + counts, {}
                joined.append(r.seq)
        else:
            return found


def drift_and_chance(
    base: DataFrame,
    new: DataFrame,
    group_cols: Sequence[str],
    bins: int = BINS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """``drift_against_base`` with ``p_value``: how likely chance alone gives such a distance.

    Values dealt anew between the two sides keep their shared range and bins, so
    a group's bin counts are all that its deals need, however many rows it has.
    """
    g = list(group_cols)
    ranges, counts = counts_against_base(base, new, g, bins)
    counts = materialize(counts)
    chance = F.pandas_udf(chances, "double")
    sides = counts.groupBy(*g, "column").agg(F.array_sort(F.collect_list(F.struct("bin", "nb", "nn"))).alias("sides"))
    # The deals are the work here, not the bytes: a few rows are still worth a task each.
    sides = sides.repartition(base.sparkSession.sparkContext.defaultParallelism, *g, "column")
    p_values = sides.select(*g, "column", chance(F.col("sides.nb"), F.col("sides.nn")).alias("p_value"))
    return _verdicts(ranges, js_from_bins(counts, ranges, g), g, threshold).join(p_values, [*g, "column"], "left")
