"""Entry-signal validation over tracker logs: excursions, edge ratios and profit distributions.

Input is a ``tracker_log`` frame (path, orderno, shift, time, pl): one row per
logged step of an order; ``path`` is the run. An order is ``(path, orderno)``.

Partitioning: the log is hash-partitioned once on the order. Per-step
de-duplication, the running excursions and the entry times all need exactly
that clustering, so they share one shuffle, and the join of excursions with
entries is co-partitioned. Cohort aggregates then shuffle only partially
aggregated rows (one per cohort, shift and task). Hashing on the order, not the
run, spreads a run that holds a large share of all rows over every task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.calendar import epoch_to_utc
from tradelens.functions.spread import spread

ORDER_KEYS = ["path", "orderno"]
# Windows sort by order number first: the names of runs begin alike, so comparing them takes far longer.
SORTED_KEYS = ["orderno", "path"]

# Cohort groupings of entries: name -> cohort columns.
GROUPINGS: dict[str, list[str]] = {
    "year_hour": ["entry_year", "entry_hour"],
    "year": ["entry_year"],
    "hour": ["entry_hour"],
}


def clustered(tracker: DataFrame) -> DataFrame:
    """The log hash-partitioned on the order, for every per-order step downstream."""
    return spread(tracker, *ORDER_KEYS)


def scan_tracker(tracker: DataFrame, tz: str = "UTC") -> DataFrame:
    """Typed log with epoch seconds turned into wall-clock time in ``tz`` (UTC by default).

    The conversion never depends on the session or host time zone.
    """
    ts = epoch_to_utc(F.col("time"))
    if tz != "UTC":
        ts = F.convert_timezone(F.lit("UTC"), F.lit(tz), ts)
    return tracker.select("path", "orderno", "shift", ts.alias("ts"), "pl")


def order_entries(tracker: DataFrame) -> DataFrame:
    """Entry time of every order (its earliest row), with entry year and hour in UTC."""
    return (
        tracker.groupBy(*ORDER_KEYS).agg(F.min("time").alias("t0"))
        .select(*ORDER_KEYS, epoch_to_utc(F.col("t0")).alias("entry_ts"))
        .withColumn("entry_year", F.year("entry_ts"))
        .withColumn("entry_hour", F.hour("entry_ts"))
    )


def tracker_domain(tracker: DataFrame, entries: DataFrame | None = None) -> DataFrame:
    """Per run: distinct entry years and hours, shift range, order and row counts.

    One per-order aggregate (entry time, shift range, row count) feeds every
    column, so the log is shuffled once by order and then only one row per
    order moves to the per-run aggregate. ``entries`` is accepted for callers
    that already have them and is not needed.
    """
    per_order = clustered(tracker).groupBy(*ORDER_KEYS).agg(
        F.min("time").alias("t0"), F.min("shift").alias("lo"), F.max("shift").alias("hi"),
        F.count(F.lit(1)).alias("rows"),
    ).withColumn("entry_ts", epoch_to_utc(F.col("t0")))
    return per_order.groupBy("path").agg(
        F.sort_array(F.collect_set(F.year("entry_ts"))).alias("years"),
        F.sort_array(F.collect_set(F.hour("entry_ts"))).alias("hours"),
        F.min("lo").alias("min_shift"),
        F.max("hi").alias("max_shift"),
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("rows").alias("n_rows"),
    )


def excursions_by_step(rows: DataFrame, *kept: str) -> DataFrame:
    """One row per logged step: MFE and MAE of its order so far, and the ``kept`` columns, equal in all rows of an order.

    All rows of a step take part. The rows are only sorted, which spills to disk, so a task
    does not hold its steps in memory.
    """
    steps = Window.partitionBy(*SORTED_KEYS).orderBy("shift")
    so_far = steps.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select(
        *ORDER_KEYS, *kept, "shift",
        F.max("pl").over(so_far).alias("mfe"), F.min("pl").over(so_far).alias("mae"),
        F.lead(F.struct("shift")).over(steps).alias("_next"),
    ).where(F.col("_next").isNull() | ~F.col("_next.shift").eqNullSafe(F.col("shift"))).drop("_next")


def excursions(tracker: DataFrame) -> DataFrame:
    """Maximum favourable and adverse excursion of every order up to each logged shift.

    Duplicate rows and steps logged twice all take part; values are not clamped at 0.
    """
    return excursions_by_step(clustered(tracker))


def excursion_grid(tracker: DataFrame) -> DataFrame:
    """Every order by every shift of its run's range; excursions where logged, NULL in gaps.

    Every logged step lays out its own row and the empty ones up to the next step, the
    first step also those before it, so the work is in proportion to the grid. Only the
    per-run shift range is joined in.
    """
    steps = Window.partitionBy(*SORTED_KEYS).orderBy("shift")
    logged = excursions_with_entries(tracker).withColumns({
        "_before": F.lag("shift").over(steps), "_next": F.lead("shift").over(steps)})
    domain = tracker.groupBy("path").agg(F.min("shift").alias("lo"), F.max("shift").alias("hi"))
    first = F.when(F.col("_before").isNull(), F.col("lo")).otherwise(F.col("shift"))
    rows = logged.join(domain, "path").withColumn("_at", F.explode(F.sequence(first, F.coalesce(F.col("_next") - 1, "hi"))))
    here = F.col("_at") == F.col("shift")
    return rows.select(
        *ORDER_KEYS, F.col("_at").alias("shift"), "entry_year", "entry_hour",
        F.when(here, F.col("mfe")).alias("mfe"), F.when(here, F.col("mae")).alias("mae"),
    )


def _grouping_label(cols: Sequence[str]) -> Column:
    year_col, hour_col = cols
    return (
        F.when((F.grouping(year_col) == 0) & (F.grouping(hour_col) == 0), F.lit("year_hour"))
        .when(F.grouping(hour_col) == 1, F.lit("year"))
        .otherwise(F.lit("hour"))
    )


def cohort_sizes(entries: DataFrame) -> DataFrame:
    """Orders per run and entry cohort, for the year-hour, year and hour groupings in one pass."""
    cols = ["entry_year", "entry_hour"]
    return entries.groupingSets(
        [["path", "entry_year", "entry_hour"], ["path", "entry_year"], ["path", "entry_hour"]],
        "path", *cols,
    ).agg(_grouping_label(cols).alias("grouping"), F.count(F.lit(1)).alias("n_orders")).select(
        "path", "grouping", "entry_year", "entry_hour", "n_orders"
    )


def entry_cohort(tracker: DataFrame, entries: DataFrame, year: int) -> DataFrame:
    """Every log row of the orders entered in ``year`` (UTC), whatever the row's own date."""
    chosen = entries.where(F.col("entry_year") == year).select(*ORDER_KEYS)
    return tracker.join(chosen, ORDER_KEYS, "left_semi")


def excursions_with_entries(tracker: DataFrame) -> DataFrame:
    """Excursion rows carrying their order's entry year and hour.

    One shuffle and one sort of the log by order and shift yield both the entry
    time and the running excursions, so no join with a separate entry table is needed.
    """
    return excursions_from_rows(rows_with_entries(tracker))


# Excursions are summed in fixed point (units of 1e-6 pip, as longs) so that
# means are exact and a mean MAE of exactly zero is recognised as zero.
FIXED_POINT = 1_000_000


def fixed_units(col: str) -> Column:
    return F.round(F.col(col) * FIXED_POINT).cast("bigint")


def fixed_mean(col: str) -> Column:
    """Mean of the non-NULL values of ``col``, summed exactly in fixed point."""
    units = fixed_units(col)
    return F.try_divide(F.sum(units).cast("double"), F.count(units).cast("double")) / FIXED_POINT


def _edge_columns() -> list[Column]:
    return [
        fixed_mean("mfe").alias("mean_mfe"),
        fixed_mean("mae").alias("mean_mae"),
    ]


def _with_ratio(df: DataFrame) -> DataFrame:
    return df.withColumn("edge_ratio", F.abs(F.try_divide(F.col("mean_mfe"), F.col("mean_mae"))))


def edge_ratio(tracker: DataFrame, grouping: str) -> DataFrame:
    """|mean MFE / mean MAE| per run, cohort and shift; a ratio of means over orders logged at that shift."""
    cohort = GROUPINGS[grouping]
    agg = excursions_with_entries(tracker).groupBy("path", *cohort, "shift").agg(*_edge_columns())
    return _with_ratio(agg).select("path", *cohort, "shift", "mean_mfe", "mean_mae", "edge_ratio")


def edge_ratio_all(tracker: DataFrame) -> DataFrame:
    """The three cohort groupings of ``edge_ratio`` in one aggregate, marked by ``grouping``."""
    return edge_ratio_all_from(excursions_with_entries(tracker))


def edge_ratio_matrix(tracker: DataFrame) -> DataFrame:
    """One row per observed cohort: order count, the run's first shift, and ratios for every shift.

    Ratios, cohort sizes and each run's shift range all come from the same
    excursion rows (every logged step of every order, already clustered by
    order), so the log is shuffled once.
    """
    exc = excursions_with_entries(tracker)
    entries = exc.select(*ORDER_KEYS, "entry_year", "entry_hour").distinct()
    domain = exc.groupBy("path").agg(F.min("shift").alias("min_shift"), F.max("shift").alias("max_shift"))
    return matrix_from(edge_ratio_all_from(exc), cohort_sizes(entries), domain)


def matrix_from(edge_long: DataFrame, sizes: DataFrame, domain: DataFrame) -> DataFrame:
    """Lay the long edge-ratio table out as one array per cohort over the run's shift range.

    The ratios of a cohort are sorted by shift and each is followed by the empty
    places up to the next, so the work grows with the length of the array. Every
    cohort of a run gets an array of the same length.
    """
    ratios = edge_long.groupBy("path", "grouping", "entry_year", "entry_hour").agg(
        F.array_sort(F.collect_list(F.struct("shift", "edge_ratio"))).alias("steps")
    )
    keys = ["path", "grouping", "entry_year", "entry_hour"]
    joined = _null_safe_join(sizes.join(domain, "path"), ratios, keys)
    gap = lambda count: F.array_repeat(F.lit(None).cast("double"), count.cast("int"))
    shifts = F.transform("steps", lambda step: step["shift"])
    following = F.concat(F.slice(shifts, 2, F.size(shifts)), F.array(F.col("max_shift") + 1))
    filled = F.zip_with("steps", following, lambda step, after: F.concat(F.array(step["edge_ratio"]), gap(after - step["shift"] - 1)))
    return joined.select(
        "path", "grouping", "entry_year", "entry_hour", "n_orders", "min_shift",
        F.concat(gap(F.get(shifts, F.lit(0)) - F.col("min_shift")), F.flatten(filled)).alias("ratios"),
    )


def edge_ratio_all_from(exc_entries: DataFrame) -> DataFrame:
    """The three cohort groupings of edge ratios from excursion rows that carry entry year and hour.

    Excursions are summed once per entry year and hour; the groupings add up those sums,
    which are exact, instead of going over all rows again.
    """
    cols = ["entry_year", "entry_hour"]
    sums = exc_entries.groupBy("path", "shift", *cols).agg(*[
        total(fixed_units(name)).alias(f"{name}_{kind}") for name in ("mfe", "mae") for kind, total in (("sum", F.sum), ("n", F.count))])
    mean = lambda name: F.try_divide(F.sum(f"{name}_sum").cast("double"), F.sum(f"{name}_n").cast("double")) / FIXED_POINT
    agg = sums.groupingSets(
        [["path", "shift", "entry_year", "entry_hour"], ["path", "shift", "entry_year"], ["path", "shift", "entry_hour"]],
        "path", "shift", *cols,
    ).agg(_grouping_label(cols).alias("grouping"), mean("mfe").alias("mean_mfe"), mean("mae").alias("mean_mae"))
    return _with_ratio(agg).select(
        "path", "grouping", "entry_year", "entry_hour", "shift", "mean_mfe", "mean_mae", "edge_ratio"
    )


def rows_with_entries(tracker: DataFrame) -> DataFrame:
    """Log rows carrying their order's entry year and hour, sorted by order and shift in every task."""
    whole = Window.partitionBy(*SORTED_KEYS)
    entry_ts = epoch_to_utc(F.min("time").over(whole))
    return clustered(tracker).sortWithinPartitions(*SORTED_KEYS, "shift").select(
        *tracker.columns, F.year(entry_ts).alias("entry_year"), F.hour(entry_ts).alias("entry_hour")
    )


def excursions_from_rows(rows: DataFrame) -> DataFrame:
    """Excursion rows with entry year and hour, from log rows that already carry them."""
    return excursions_by_step(rows, "entry_year", "entry_hour")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on keys that may be NULL on both sides (cohort columns a grouping lacks)."""
    l_ = left.alias("l")
    r_ = right.alias("r")
    cond = [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys]
    others = [c for c in right.columns if c not in keys]
    return l_.join(r_, cond, "left").select("l.*", *[F.col(f"r.{c}") for c in others])


def _values_with_counts(tracker: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct pl values per group with their multiplicity (NULL pl kept as its own value)."""
    return tracker.groupBy(*keys, "pl").agg(F.count(F.lit(1)).alias("c"))


def distribution(tracker: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles (linear interpolation) and max of pl per group.

    Exact quartiles are read off cumulative counts of the distinct values of a
    group: the rows are first reduced to (value, multiplicity), which map-side
    aggregation shrinks before the shuffle, and only those distinct values are
    scanned in order. The sorted scan spills to disk instead of holding a
    group in memory. Mean and deviation use the two-pass form on the same
    scan. Groups whose pl are all NULL give n = 0 and NULL statistics.
    """
    vc = _values_with_counts(tracker, keys)
    v = F.col("pl")
    c = F.when(v.isNotNull(), F.col("c")).otherwise(F.lit(0))
    numbers_first = sorted(keys, key=["shift", "entry_hour", "entry_year", "path"].index)
    whole = Window.partitionBy(*numbers_first)
    upto = Window.partitionBy(*numbers_first).orderBy(F.col("pl").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    scanned = vc.select(
        *keys, "pl", c.alias("c"),
        F.sum(c).over(whole).alias("n"),
        F.sum(c * v).over(whole).alias("sum_v"),
        F.sum(c).over(upto).alias("cum"),
    ).withColumn("mean", F.try_divide(F.col("sum_v"), F.col("n").cast("double")))
    lo_hi = []
    for q in (0.25, 0.5, 0.75):
        pos = F.lit(q) * (F.col("n") - 1)
        for tag, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            hit = (F.col("c") > 0) & (F.col("cum") - F.col("c") <= rank) & (rank < F.col("cum"))
            lo_hi.append(F.min(F.when(hit, v)).alias(f"q{int(q * 100)}_{tag}"))
    agg = scanned.groupBy(*keys).agg(
        F.max("n").alias("n"),
        F.max("mean").alias("mean"),
        F.sum(F.when(F.col("c") > 0, F.col("c") * (v - F.col("mean")) * (v - F.col("mean")))).alias("m2"),
        F.min(F.when(F.col("c") > 0, v)).alias("min"),
        F.max(F.when(F.col("c") > 0, v)).alias("max"),
        *lo_hi,
    )
    out = [*keys, F.col("n").cast("bigint").alias("n"), "mean",
           F.when(F.col("n") >= 2, F.sqrt(F.greatest(F.col("m2"), F.lit(0.0)) / (F.col("n") - 1))).alias("std"),
           "min"]
    for q in (25, 50, 75):
        pos = F.lit(q / 100.0) * (F.col("n") - 1)
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"q{q}_lo"), F.col(f"q{q}_hi")
        out.append(F.when(F.col("n") > 0, lo + frac * (hi - lo)).alias(f"p{q}"))
    out.append("max")
    return agg.select(*out)


def move_stats_all(tracker: DataFrame) -> DataFrame:
    return distribution(tracker, ["path", "shift"])


def move_stats_by_year(tracker: DataFrame) -> DataFrame:
    return distribution(rows_with_entries(tracker), ["path", "entry_year", "shift"])


def move_stats_by_hour(tracker: DataFrame) -> DataFrame:
    return distribution(rows_with_entries(tracker), ["path", "entry_hour", "shift"])


def excursion_extremes(tracker: DataFrame) -> DataFrame:
    """Best and worst pl of each order over its whole log, and the first shift reaching each."""
    valid = F.col("pl").isNotNull()
    agg = tracker.groupBy(*ORDER_KEYS).agg(
        F.max(F.when(valid, F.struct(F.col("pl").alias("v"), (-F.col("shift")).alias("neg_shift")))).alias("best"),
        F.min(F.when(valid, F.struct(F.col("pl").alias("v"), F.col("shift").alias("s")))).alias("worst"),
        F.max("shift").alias("last_shift"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return agg.select(
        *ORDER_KEYS,
        F.col("best.v").alias("final_mfe"), (-F.col("best.neg_shift")).cast("int").alias("shift_mfe"),
        F.col("worst.v").alias("final_mae"), F.col("worst.s").cast("int").alias("shift_mae"),
        "last_shift", "n_rows",
    )


def entry_signal_tstat(tracker: DataFrame) -> DataFrame:
    """t statistic of open profit against zero per run and shift."""
    agg = tracker.groupBy("path", "shift").agg(
        F.count("pl").alias("n"), F.avg("pl").alias("mean"), F.stddev_samp("pl").alias("std")
    )
    return agg.select(
        "path", "shift", "n", "mean", "std",
        F.when(F.col("n") >= 2, F.try_divide(F.col("mean"), F.col("std") / F.sqrt(F.col("n")))).alias("t"),
    )


def approx_move_quantiles(tracker: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles of pl per run and shift from a bounded-memory quantile sketch (rank error 1/accuracy)."""
    agg = tracker.where(F.col("pl").isNotNull()).groupBy("path", "shift").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("pl", [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return agg.select(
        "path", "shift", "n",
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"),
    )


def approx_distinct_orders(tracker: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Distinct orders per run and UTC hour of the rows, from a mergeable sketch.

    The sketch keeps small sets as they are, so their counts are exact, and needs no
    shuffle of distinct keys.
    """
    return tracker.groupBy("path", F.hour(epoch_to_utc(F.col("time"))).cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("orderno", F.lit(log2_buckets))).alias("approx_orders"),
    )


# Cumulative Poisson(1) probabilities P(K <= k) for k = 0..7, used to draw bootstrap weights.
POISSON1_CDF = [0.36787944, 0.73575888, 0.91969860, 0.98101184, 0.99634015, 0.99940582, 0.99991676, 0.99998975]


# Shifts of a cohort that are resampled together.
SHIFT_BLOCK = 32


def _order_weights(path: str | None, orders: pa.Array, replicates: int, seed: int) -> np.ndarray:
    """Poisson(1) weights, one row per order and a column per replicate.

    They come from the 64-bit xxHash of seed, replicate, run and order, each hashed on top
    of the one before, nulls left out; the last step is written out for all orders at once.
    """
    start = xxhash.xxh64_intdigest(seed.to_bytes(4, "little", signed=True), 42)
    runs = [xxhash.xxh64_intdigest(r.to_bytes(4, "little"), start) for r in range(1, replicates + 1)]
    if path is not None:
        runs = [xxhash.xxh64_intdigest(path.encode(), h) for h in runs]
    p1, p2, p3, p4, p5 = (np.uint64(p) for p in (
        0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
    turned = lambda x, by: (x << np.uint64(by)) | (x >> np.uint64(64 - by))
    runs, numbers = np.array(runs, np.uint64), orders.fill_null(0).to_numpy().view(np.uint64)
    h = (runs + p5 + np.uint64(8)) ^ (turned(numbers * p2, 31) * p1)[:, None]
    h = turned(h, 27) * p1 + p4
    h = (h ^ (h >> np.uint64(33))) * p2
    h = (h ^ (h >> np.uint64(29))) * p3
    h = np.where(orders.is_valid().to_numpy(zero_copy_only=False)[:, None], h ^ (h >> np.uint64(32)), runs)
    u = h.view(np.int64) % 1_000_000_000 / 1.0e9
    return np.searchsorted(POISSON1_CDF, u, side="right").astype(np.uint8)


def _ratio_bounds(group: pa.Table, replicates: int, seed: int, level: float) -> tuple[pa.Array, list[tuple]]:
    """For each shift of a cohort's block: bounds of the resampled edge ratio and the number of ratios."""
    path = group.column("path")[0].as_py()
    orders = group.column("orderno").combine_chunks().dictionary_encode(null_encoding="encode")
    order, orders = orders.indices.to_numpy(), orders.dictionary
    weights = np.concatenate([_order_weights(path, orders[at : at + 10_000], replicates, seed) for at in range(0, len(orders), 10_000)])
    shifts = group.column("shift").combine_chunks().dictionary_encode(null_encoding="encode")
    place = shifts.indices.to_numpy()
    values = []
    for name in ("mfe", "mae"):
        known = group.column(name).is_valid().to_numpy()
        # In fixed point, so that a sum of exactly zero is recognised as zero.
        values += [np.rint(group.column(name).fill_null(0.0).to_numpy() * FIXED_POINT), known.astype(np.float64)]
    values, bounds = np.stack(values), []
    for cell in range(len(shifts.dictionary)):
        here = np.flatnonzero(place == cell)
        sums = sum(values[:, part] @ weights[order[part]].astype(np.float64) for part in np.array_split(here, -(-len(here) // 10_000)))
        mfe, n_mfe, mae, n_mae = sums
        defined = (n_mfe > 0) & (n_mae > 0) & (mae != 0)
        ratios = np.abs((mfe / np.where(defined, n_mfe, 1)) / np.where(defined, mae / np.where(defined, n_mae, 1), 1))[defined]
        tail = (1.0 - level) / 2.0
        low, high = np.quantile(ratios, [tail, 1.0 - tail]).tolist() if len(ratios) else (None, None)
        bounds.append((low, high, len(ratios)))
    return shifts.dictionary, bounds


def edge_ratio_bootstrap(
    tracker: DataFrame,
    grouping: str = "hour",
    replicates: int = 50,
    seed: int = 7,
    level: float = 0.95,
) -> DataFrame:
    """Bootstrap bounds of the edge ratio per run, cohort and shift, resampling orders.

    Poisson bootstrap: in each replicate every order gets an independent
    Poisson(1) weight drawn from a hash of (seed, replicate, order), so the
    resampling is reproducible when tasks are retried. A cohort's orders meet in
    blocks of shifts, where all replicates are one matrix product; bounds are
    exact percentiles over the replicates of a cell.
    """
    cohort = GROUPINGS[grouping]
    cell = ["path", *cohort, "shift"]
    exc = excursions_with_entries(tracker)
    point = _with_ratio(exc.groupBy(*cell).agg(F.count(F.lit(1)).alias("n_orders"), *_edge_columns()))

    def resampled(group: pa.Table) -> pa.Table:
        shifts, bounds = _ratio_bounds(group, replicates, seed, level)
        keys = group.select(["path", *cohort]).take([0] * len(shifts))
        low, high, count = (pa.array(column, kind) for column, kind in zip(zip(*bounds), (pa.float64(), pa.float64(), pa.int64())))
        return pa.table([*keys.columns, shifts, low, high, count], names=[*cell, "ratio_lo", "ratio_hi", "n_replicates"])

    block = F.floor(F.col("shift") / SHIFT_BLOCK).alias("block")
    bounds = exc.select(*cell, "orderno", "mfe", "mae").groupBy("path", *cohort, block).applyInArrow(
        resampled, ", ".join(["path string", *(f"{name} int" for name in cohort), "shift int, ratio_lo double, ratio_hi double, n_replicates long"]))
    return point.join(bounds, cell, "left").select(*cell, "n_orders", "edge_ratio", "ratio_lo", "ratio_hi", "n_replicates")


def tracker_quarantine(tracker: DataFrame) -> DataFrame:
    """Flagged steps: NULL pl, exact repeats, and steps logged twice with different values."""
    log = clustered(tracker)
    rows = log.groupBy(*ORDER_KEYS, "shift", "time", "pl").agg(F.count(F.lit(1)).alias("c"))
    steps = rows.groupBy(*ORDER_KEYS, "shift").agg(
        F.sum("c").alias("n_rows"),
        F.max("c").alias("max_copies"),
        F.size(F.collect_set("pl")).cast("bigint").alias("n_values"),
        F.max(F.col("pl").isNull()).alias("has_null"),
    )
    rules = F.array(
        F.when(F.col("has_null"), F.lit("null_pl")),
        F.when(F.col("max_copies") > 1, F.lit("repeat")),
        F.when(F.col("n_values") >= 2, F.lit("conflict")),
    )
    return steps.select(
        *ORDER_KEYS, "shift", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"),
        F.col("n_rows").cast("bigint").alias("n_rows"), "n_values",
    )


def edge_ratio_peak(tracker: DataFrame) -> DataFrame:
    """Per run and entry-hour cohort: the shift where the edge ratio peaks, and the ratio there.

    Ties go to the earliest shift, the natural exit when holding longer gains
    nothing. Cohorts whose ratio is never defined give no row.
    """
    ratios = edge_ratio(tracker, "hour").where(F.col("edge_ratio").isNotNull())
    best = ratios.groupBy("path", "entry_hour").agg(
        F.max(F.struct(F.col("edge_ratio"), (-F.col("shift")).alias("neg_shift"))).alias("best"),
        F.count(F.lit(1)).alias("n_shifts"),
    )
    return best.select(
        "path", "entry_hour", (-F.col("best.neg_shift")).cast("int").alias("peak_shift"),
        F.col("best.edge_ratio").alias("peak_ratio"), "n_shifts",
    )
