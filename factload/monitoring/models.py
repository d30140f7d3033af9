"""Per-job models of run duration and batch size, fitted for all jobs at once by aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    lit,
    log,
    map_from_entries,
    percentile,
    percentile_approx,
    regr_intercept,
    regr_slope,
    sqrt,
    struct,
    try_element_at,
    weekday,
    when,
)

from factload.monitoring.history import duration_secs, succeeded
from factload.operators.joins import lookup

# Number of runs on a weekday at which the job-specific and global effects have equal weight.
_SHRINKAGE_RUNS = 10


def fit_durations(runs: DataFrame) -> DataFrame:
    """Fit a least-squares line per job: seconds = ``base_secs`` + ``secs_per_million`` x rows.

    Rows are in millions. The fit uses the job's ``run_count`` successful runs with a known size
    and duration. With fewer than three distinct sizes the fit is trivial, so the job gets nulls.

    ``rmse_secs`` is computed in a second pass. Deriving it from the first pass's sums would suffer
    catastrophic cancellation precisely when the fit is good.
    """
    samples = (
        runs.where(succeeded())
        .select("job_name", "batch_rows", duration_secs().cast("double").alias("secs"))
        .dropna()
        .withColumn("millions", col("batch_rows") / 1e6)
    )
    linear_fit = struct(
        regr_intercept("secs", "millions").alias("base_secs"),
        regr_slope("secs", "millions").alias("secs_per_million"),
        F.min("batch_rows").alias("smallest"),
        F.max("batch_rows").alias("largest"),
    )
    models = (
        samples.groupBy("job_name")
        .agg(linear_fit.alias("line"))
        .select("job_name", "line.*")
    )

    size = col("batch_rows")
    residual = (
        col("secs") - col("base_secs") - col("secs_per_million") * col("millions")
    )
    has_three_sizes = bool_or((size > col("smallest")) & (size < col("largest")))
    return (
        lookup(samples, models, "job_name")
        .groupBy("job_name")
        .agg(
            count("*").alias("run_count"),
            when(has_three_sizes, F.max("base_secs")).alias("base_secs"),
            when(has_three_sizes, F.max("secs_per_million")).alias("secs_per_million"),
            when(has_three_sizes, sqrt(avg(residual * residual))).alias("rmse_secs"),
        )
    )


def fit_volumes(runs: DataFrame) -> DataFrame:
    """Estimate ``expected_rows`` per job and ``weekday`` from successful non-empty runs.

    On a log scale, the estimate is the job's baseline, plus a global weekday effect, plus the job's
    deviation from that effect, shrunk according to its run count. All three are medians, so they
    are robust to outliers. After the first aggregation each job has at most seven rows.
    """
    median_log_size = percentile_approx(log("batch_rows"), 0.5)
    weekday_stats = (
        runs.where(succeeded() & (col("batch_rows") > 0))
        .groupBy("job_name", weekday("start_time").alias("weekday"))
        .agg(median_log_size.alias("size"), count("*").alias("runs"))
    )
    job_window = Window.partitionBy("job_name")
    size = col("size")
    effect = coalesce("effect", lit(0.0))
    num_runs = col("runs")

    weekday_effects = (
        weekday_stats.withColumn(
            "above", size - percentile(size, 0.5, num_runs).over(job_window)
        )
        .groupBy("weekday")
        .agg(percentile_approx("above", 0.5).alias("effect"))
    )
    broadcast_effects = broadcast(weekday_effects)

    job_weight = num_runs / (num_runs + _SHRINKAGE_RUNS)
    deviation_entry = struct("weekday", job_weight * (size - effect - col("level")))
    job_models = (
        weekday_stats.join(broadcast_effects, "weekday")
        .withColumn("level", percentile(size - effect, 0.5, num_runs).over(job_window))
        .groupBy("job_name", "level")
        .agg(map_from_entries(collect_list(deviation_entry)).alias("habits"))
    )
    job_deviation = coalesce(try_element_at("habits", "weekday"), lit(0.0))
    expected = exp(col("level") + effect + job_deviation)
    return (
        job_models.withColumn("weekday", explode(lit(list(range(7)))))
        .join(broadcast_effects, "weekday", "left")
        .select("job_name", "weekday", expected.alias("expected_rows"))
    )


def flag_unusual_volumes(
    runs: DataFrame, volumes: DataFrame, factor: float = 3.0
) -> DataFrame:
    """Return the successful runs of jobs in ``volumes``, with their ``expected_rows``.

    A run is ``unusual`` if its batch is more than ``factor`` times smaller or larger than expected.
    """
    size = col("batch_rows")
    expected = col("expected_rows")
    runs_with_size = runs.where(succeeded() & size.isNotNull())
    runs_with_weekday = runs_with_size.withColumn("weekday", weekday("start_time"))
    return (
        lookup(runs_with_weekday, volumes, ["job_name", "weekday"], "inner")
        .drop("weekday")
        .withColumn("unusual", (size < expected / factor) | (size > expected * factor))
    )
