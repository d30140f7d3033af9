"""Expected results of the run reports, in DuckDB SQL."""

_DURATION_SECS = "date_diff('microsecond', start_time, end_time) / 1e6"

JOB_SUMMARIES = f"""
    WITH runs AS (
        SELECT *, status = 'SUCCESS' AS ok, status IN ('FATAL_ERROR', 'ERROR') AS bad,
               {_DURATION_SECS} AS secs
        FROM job_runs
    ), failures AS (
        SELECT job_name, message AS top_failure FROM runs WHERE bad GROUP BY job_name, message
        QUALIFY row_number() OVER (PARTITION BY job_name ORDER BY count(*) DESC, message) = 1
    )
    SELECT job_name, count(*) AS run_count, count(*) FILTER (ok) AS succeeded,
           count(*) FILTER (bad) AS failed, count(*) FILTER (NOT ok AND NOT bad) AS unfinished,
           count(*) FILTER (ok AND merged_rows = 0) AS empty_runs,
           coalesce(sum(merged_rows) FILTER (ok), 0)::BIGINT AS total_merged,
           avg(secs) FILTER (ok AND secs >= 0) AS mean_secs,
           max(secs) FILTER (ok AND secs >= 0) AS max_secs, top_failure
    FROM runs LEFT JOIN failures USING (job_name) GROUP BY job_name, top_failure
"""

JOBS_TO_RESTART = """
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY job_name ORDER BY start_time, run_id) AS place
        FROM job_runs
    )
    SELECT job_name, run_id, status, coalesce(params_json, '{}') AS params_json,
           max(start_time) FILTER (status = 'SUCCESS') OVER job AS last_success_at,
           place - coalesce(max(place) FILTER (status = 'SUCCESS') OVER job, 0)
               AS runs_since_success
    FROM numbered
    WINDOW job AS (PARTITION BY job_name)
    QUALIFY place = max(place) OVER job AND status <> 'SUCCESS'
"""

OVERLAPPING_RUNS = """
    SELECT r.run_id, r.job_name, r.start_time, count(*) AS running_before,
           max(e.end_time) AS busy_until
    FROM job_runs AS r JOIN job_runs AS e
        ON e.job_name = r.job_name
        AND (e.start_time, e.run_id) < (r.start_time, r.run_id)
        AND r.start_time < e.end_time
    GROUP BY ALL
"""

JOB_DURATIONS = f"""
    WITH points AS (
        SELECT job_name, batch_rows, batch_rows / 1e6 AS millions, {_DURATION_SECS} AS secs
        FROM job_runs WHERE status = 'SUCCESS' AND batch_rows IS NOT NULL AND end_time >= start_time
    ), lines AS (
        SELECT job_name, regr_intercept(secs, millions) AS base_secs,
               regr_slope(secs, millions) AS secs_per_million
        FROM points GROUP BY job_name HAVING count(DISTINCT batch_rows) >= 3
    )
    SELECT job_name, count(*) AS run_count, base_secs, secs_per_million,
           sqrt(avg(pow(secs - base_secs - secs_per_million * millions, 2))) AS rmse_secs
    FROM points LEFT JOIN lines USING (job_name) GROUP BY job_name, base_secs, secs_per_million
"""
