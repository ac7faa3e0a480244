"""Parameter sweeps: which parameter sets hold up across consecutive test windows.

A pass is one parameter combination tested in one window (one optimization
report); a sweep is (ea, symbol, timeframe). Parameter texts ``a=1; b=2; `` are
split inside the JVM with higher-order functions, so each pass is handled in
its own row. The only shuffles are the de-duplication of repeated pass rows
and the per-(sweep, parameter set) aggregates, which combine map-side first.
Sorting and ranking run per sweep over its parameter sets, whose number is
bounded by the sweep's grid, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions import paths
from tradelens.functions.numbers import DECIMAL_PATTERN
from tradelens.operators.runs import run_manifest

PASS_KEYS = ["report_path", "pass_no"]
SWEEP_KEYS = ["ea", "symbol", "timeframe"]
PASS_COLUMNS = [
    "report_path", "pass_no", "params_text", "profit", "n_trades", "profit_factor",
    "expected_payoff", "dd_amount", "dd_pct",
]
SWEPT_LINE = r"^([^,]+),F=1$"


def swept_params(param_files: DataFrame) -> DataFrame:
    """Parameters each strategy's parameter file marks as swept (``<name>,F=1``), with their first line."""
    line = F.regexp_replace(F.regexp_replace(F.col("line"), "\r$", ""), r"^\s+|\s+$", "")
    marked = param_files.select(
        paths.param_file_ea(F.col("path")).alias("ea"), "line_no", line.alias("clean")
    ).where(F.col("clean").rlike(SWEPT_LINE) & F.col("ea").isNotNull())
    return marked.groupBy("ea", F.regexp_extract("clean", SWEPT_LINE, 1).alias("param")).agg(
        F.min("line_no").cast("int").alias("position")
    )


def param_pairs(text: Column) -> Column:
    """(name, value) pairs of ``a=1; b=2; ``: split on ``'; '``, cut at the first ``=``, empty and ``=``-less segments dropped."""
    segments = F.filter(F.split(text, "; "), lambda s: (s != "") & (F.instr(s, "=") > 0))
    return F.transform(
        segments,
        lambda s: F.struct(
            F.substring_index(s, "=", 1).alias("name"),
            F.substring(s, F.instr(s, "=") + 1, F.lit(1 << 30)).alias("value"),
        ),
    )


def has_unique_names(pairs: Column) -> Column:
    names = F.transform(pairs, lambda p: p.getField("name"))
    return F.size(F.array_distinct(names)) == F.size(names)


def distinct_passes(passes: DataFrame) -> DataFrame:
    """Each (report_path, pass_no) once. Repeated pass rows are exact copies, so a plain DISTINCT does it."""
    return passes.distinct()


def expand_params(passes: DataFrame) -> DataFrame:
    """One row per pass and parameter name with its text value; passes naming a parameter twice give none."""
    pairs = param_pairs(F.col("params_text"))
    return (
        distinct_passes(passes.select(*PASS_KEYS, "params_text")).select(*PASS_KEYS, pairs.alias("pairs"))
        .where(F.col("pairs").isNotNull() & has_unique_names(F.col("pairs")))
        .select(*PASS_KEYS, F.inline("pairs"))
    )


def union_passes(extracted: DataFrame, parsed: DataFrame) -> DataFrame:
    """Passes of both sources aligned by name, each (report_path, pass_no) once per source.

    Extracted passes repeat only as exact copies. A report may list one number with
    different values; then the smallest row counts.
    """
    a = distinct_passes(extracted.select(*PASS_COLUMNS)).withColumn("source", F.lit("opt_passes"))
    rest = [c for c in PASS_COLUMNS if c not in PASS_KEYS]
    b = parsed.groupBy(*PASS_KEYS).agg(F.min(F.struct(*rest)).alias("row")).select(*PASS_KEYS, "row.*").select(*PASS_COLUMNS).withColumn("source", F.lit("report_files"))
    return a.unionByName(b, allowMissingColumns=True)


def numeric_value(text: Column) -> Column:
    """A swept value as a number; NULL unless it is a plain decimal number (spaces around allowed)."""
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))


def swept_lists(swept: DataFrame) -> DataFrame:
    """Per strategy, its swept parameter names in position order (a short list)."""
    return swept.groupBy("ea").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("position", "param"))), lambda s: s.getField("param"))
        .alias("swept")
    )


def with_sweep_keys(passes: DataFrame) -> DataFrame:
    keys = paths.optimization_keys(F.col("report_path"))
    return passes.select("*", *[keys[k].alias(k) for k in ("ea", "symbol", "timeframe", "date_to")])


def swept_values(passes: DataFrame, swept: DataFrame) -> DataFrame:
    """Passes with ``params``: (name, numeric value) for every swept parameter of their strategy, in position order.

    ``swept`` is small (strategies x swept parameters); the join leaves the
    choice of broadcast to the optimizer and Adaptive Query Execution, which
    see its real size.
    """
    # The name -> value map is built once per pass, before the join, so the
    # optimizer cannot inline it into the per-parameter lambda below.
    prepared = (
        with_sweep_keys(passes)
        .withColumn("_pairs", param_pairs(F.col("params_text")))
        .withColumn("_values", F.when(has_unique_names(F.col("_pairs")), F.map_from_entries(F.col("_pairs"))))
        .drop("_pairs")
    )
    keyed = prepared.join(swept_lists(swept), "ea")
    return keyed.withColumn(
        "params",
        F.transform(
            F.col("swept"),
            lambda name: F.struct(
                name.alias("name"), numeric_value(F.try_element_at(F.col("_values"), name)).alias("value")
            ),
        ),
    ).drop("swept", "_values")


def cast_swept_params(passes: DataFrame, swept: DataFrame) -> DataFrame:
    """One row per usable pass and swept parameter of its strategy, with the value as a number (or NULL)."""
    return swept_values(passes, swept).select(
        *PASS_KEYS, "ea", F.inline("params")
    ).withColumnRenamed("name", "param")


def sweep_passes(passes: DataFrame, swept: DataFrame) -> DataFrame:
    """Passes whose swept values are all numeric, with sweep keys and ``params``."""
    return swept_values(passes, swept).where(
        (F.size("params") > 0) & F.forall("params", lambda p: p.getField("value").isNotNull())
    )


def window_index(specs: DataFrame) -> DataFrame:
    """Optimization windows by sweep and end date: start date, spec and window number (first spec wins)."""
    manifest = run_manifest(specs).where(F.col("window_no").isNotNull())
    return manifest.groupBy("ea", "symbol", "timeframe", "date_to").agg(
        F.min(F.struct("spec_name", "window_no", "date_from")).alias("w")
    ).select(
        "ea", "symbol", "timeframe", "date_to",
        F.col("w.date_from").alias("date_from"), F.col("w.spec_name").alias("spec_name"),
        F.col("w.window_no").alias("window_no"),
    )


def test_period(date_from: Column, date_to: Column) -> Column:
    return F.when(
        date_from.isNotNull(),
        F.concat_ws("-", F.date_format(date_from, "yyyy.MM.dd"), F.date_format(date_to, "yyyy.MM.dd")),
    )


def tag_passes(passes: DataFrame, specs: DataFrame) -> DataFrame:
    """Every pass with strategy, symbol, timeframe, its window's dates and the test period text."""
    keyed = with_sweep_keys(passes)
    return keyed.join(window_index(specs), ["ea", "symbol", "timeframe", "date_to"], "left").select(
        *PASS_KEYS, "ea", "symbol", "timeframe", "date_from", "date_to",
        test_period(F.col("date_from"), F.col("date_to")).alias("test_period"),
    )


def pass_detail(passes: DataFrame, swept: DataFrame, specs: DataFrame) -> DataFrame:
    """Sweep detail: swept values, window, symbol, timeframe and six metrics per pass."""
    return pass_detail_from(sweep_passes(passes, swept), specs)


def pass_detail_from(sweep: DataFrame, specs: DataFrame) -> DataFrame:
    """Sweep detail from passes that already carry sweep keys and ``params``."""
    tagged = sweep.join(window_index(specs), ["ea", "symbol", "timeframe", "date_to"], "left")
    return tagged.select(
        "ea", "symbol", "timeframe", "params",
        test_period(F.col("date_from"), F.col("date_to")).alias("test_period"),
        "profit", "n_trades", "profit_factor", "expected_payoff", "dd_amount", "dd_pct",
    )


STABILITY_COLUMNS = ["cnt", "profit_sum", "sharpe"]
RANGE_METRICS = ["profit", "n_trades", "profit_factor", "expected_payoff"]
RANGE_COLUMNS = [f"{m}_{s}" for m in RANGE_METRICS for s in ("min", "mean", "max")]


def param_stats(sweep: DataFrame) -> DataFrame:
    """Stability and ranges per sweep and parameter set, as one fused aggregate."""
    ranges = []
    for m in RANGE_METRICS:
        ranges += [F.min(m).alias(f"{m}_min"), F.avg(m).alias(f"{m}_mean"), F.max(m).alias(f"{m}_max")]
    return sweep.groupBy(*SWEEP_KEYS, "params").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.sum("profit").alias("profit_sum"),
        F.try_divide(F.avg("profit"), F.stddev_samp("profit")).alias("sharpe"),
        *ranges,
    )


def param_stability(sweep: DataFrame) -> DataFrame:
    return param_stats(sweep).select(*SWEEP_KEYS, "params", *STABILITY_COLUMNS)


def param_ranges(sweep: DataFrame) -> DataFrame:
    return param_stats(sweep).select(*SWEEP_KEYS, "params", *RANGE_COLUMNS)


def param_summary(sweep: DataFrame) -> DataFrame:
    """Stability and ranges per set, with a 0-based index in ascending order of the swept values."""
    by_params = Window.partitionBy(*SWEEP_KEYS).orderBy("params")
    return param_stats(sweep).select(
        *SWEEP_KEYS, (F.row_number().over(by_params) - 1).cast("bigint").alias("idx"),
        "params", *STABILITY_COLUMNS, *RANGE_COLUMNS,
    )


def top_param_sets(sweep: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sets of each sweep with the highest sharpe (then more passes, then parameter order)."""
    ranked = Window.partitionBy(*SWEEP_KEYS).orderBy(F.desc("sharpe"), F.desc("cnt"), F.asc("params"))
    return (
        param_stability(sweep).where(F.col("sharpe").isNotNull())
        .withColumn("rank", F.row_number().over(ranked).cast("int"))
        .where(F.col("rank") <= k)
        .select(*SWEEP_KEYS, "rank", "params", *STABILITY_COLUMNS)
    )


def walk_forward_oos(sweep: DataFrame, specs: DataFrame) -> DataFrame:
    """Each window's most profitable set, and what the same set earns in the next window of its spec.

    The best pass per window is an aggregate (``min_by`` over descending profit
    then ascending parameters), combined map-side; the next window's results
    come from one aggregate per (window, set) joined on ``window_no + 1``.
    """
    windowed = sweep.join(window_index(specs), ["ea", "symbol", "timeframe", "date_to"]).select(
        *SWEEP_KEYS, "spec_name", "window_no", "params", "profit"
    )
    best = windowed.groupBy(*SWEEP_KEYS, "spec_name", "window_no").agg(
        F.min_by(F.struct("params", "profit"), F.struct((-F.col("profit")).alias("p"), F.col("params"))).alias("b")
    ).select(
        *SWEEP_KEYS, "spec_name", "window_no",
        F.col("b.params").alias("best_params"), F.col("b.profit").alias("in_profit"),
    )
    nxt = windowed.groupBy(*SWEEP_KEYS, "spec_name", "window_no", "params").agg(
        F.count(F.lit(1)).alias("oos_passes"), F.avg("profit").alias("oos_profit")
    ).select(
        *SWEEP_KEYS, "spec_name", (F.col("window_no") - 1).alias("window_no"),
        F.col("params").alias("best_params"), "oos_passes", "oos_profit",
    )
    return best.join(nxt, [*SWEEP_KEYS, "spec_name", "window_no", "best_params"], "left").select(
        *SWEEP_KEYS, F.col("window_no").cast("int").alias("window_no"), "best_params", "in_profit",
        F.coalesce("oos_passes", F.lit(0)).cast("bigint").alias("oos_passes"), "oos_profit",
    )


def sweep_window_quality(passes: DataFrame) -> DataFrame:
    """Per window (report): passes run, passes in profit, best and median profit."""
    keyed = with_sweep_keys(passes)
    return keyed.groupBy("report_path", "ea", "symbol", "timeframe", "date_to").agg(
        F.count(F.lit(1)).alias("n_passes"),
        F.count_if(F.col("profit") > 0).alias("n_profitable"),
        F.max("profit").alias("best_profit"),
        F.percentile("profit", 0.5).alias("median_profit"),
    )


def param_sensitivity(sweep: DataFrame) -> DataFrame:
    """Mean profit, win share and mean profit factor per sweep, swept parameter and value."""
    exploded = sweep.select(*SWEEP_KEYS, F.inline("params"), "profit", "profit_factor")
    return exploded.groupBy(*SWEEP_KEYS, F.col("name").alias("param"), "value").agg(
        F.count(F.lit(1)).alias("n_passes"),
        F.avg("profit").alias("mean_profit"),
        F.avg((F.col("profit") > 0).cast("double")).alias("win_share"),
        F.avg("profit_factor").alias("mean_profit_factor"),
    )


def param_plateau(sweep: DataFrame) -> DataFrame:
    """Mean profit of every parameter set together with its neighbours, and the worst among them.

    Neighbours differ in one parameter only, by adjacent values of those tried in the sweep.
    Sets that agree in all other parameters form a line, on which a neighbour is the row
    before or after; no pairs of sets are formed.
    """
    keys = [*SWEEP_KEYS, "params"]
    sets = param_ranges(sweep).select(*keys, "profit_mean")
    lines = sets.select(*keys, "profit_mean", F.explode("params").alias("own")).select(
        *keys, "profit_mean", F.col("own.name").alias("name"), F.col("own.value").alias("value"),
        F.filter("params", lambda p: p["name"] != F.col("own.name")).alias("others"))
    upwards = Window.partitionBy(*SWEEP_KEYS, "name").orderBy("value")
    steps = lines.select(*SWEEP_KEYS, "name", "value").distinct().withColumn("place", F.row_number().over(upwards))
    line = Window.partitionBy(*SWEEP_KEYS, "name", "others").orderBy("place")
    beside = [F.when(F.abs(step("place").over(line) - F.col("place")) == 1, step("profit_mean").over(line)) for step in (F.lag, F.lead)]
    near = lines.join(steps, [*SWEEP_KEYS, "name", "value"]).select(*keys, "profit_mean", F.array_compact(F.array(*beside)).alias("near"))
    total = F.aggregate("near", F.lit(0.0), lambda x, y: x + y)
    return near.groupBy(*keys).agg(
        F.first("profit_mean").alias("profit_mean"), F.sum(F.size("near")).alias("n_neighbours"),
        F.sum(total).alias("_sum"), F.min(F.array_min("near")).alias("_worst"),
    ).select(
        *keys, "profit_mean", "n_neighbours",
        ((F.col("profit_mean") + F.col("_sum")) / (F.col("n_neighbours") + 1)).alias("plateau_profit"),
        F.least("profit_mean", "_worst").alias("worst_profit"))
