"""Queries over the training run history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapcast.operators import gate
from tapcast.queries import shared_sql as sql
from tapcast.sources.archive import backfill
from tapcast.sources.scratch import new_scratch_path
from tapcast.sources.tables import load
from tapcast.streaming.upserts import MetricHistory

_RUNS_SQL = "(SELECT *, CASE WHEN NOT isnan(roc_auc_mean) THEN roc_auc_mean END AS mean FROM training_runs)"
_BEST_RUNS_SQL = f"""(
    SELECT experiment_id, run_id, coalesce(mean, 0) AS best_mean, count(*) OVER (PARTITION BY experiment_id) AS runs
    FROM {_RUNS_SQL} QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY mean DESC NULLS LAST, run_id) = 1)"""


def _build_t_test_sql(run_pairs_sql: str) -> str:
    """Build SQL that adds the t-statistic and p-value for `run_id` versus `rival_id`.

    The p-value is computed from the power series of the incomplete beta function.
    """
    return f"""(
        WITH samples AS (
            SELECT run_id, count(*) AS n, avg(metric_value) AS centre,
                   if(min(metric_value) = max(metric_value), 0, var_pop(metric_value) * count(*)) AS squares
            FROM run_metrics WHERE metric = 'roc_auc' AND isfinite(metric_value) GROUP BY run_id),
        tested AS (
            SELECT pairs.*, coalesce(own.n, 0) AS value_count, coalesce(rival.n, 0) AS previous_count,
                   own.n + rival.n - 2 AS freedom,
                   CASE WHEN own.n > 1 AND rival.n > 1 THEN (own.centre - rival.centre)
                       / sqrt(nullif(own.squares + rival.squares, 0) / freedom * (1 / own.n + 1 / rival.n)) END AS t
            FROM {run_pairs_sql} AS pairs
            LEFT JOIN samples AS own ON own.run_id = pairs.run_id
            LEFT JOIN samples AS rival ON rival.run_id = rival_id),
        shaped AS (
            SELECT *, abs(t) >= 2 AS far, if(far, freedom, t * t) / (freedom + t * t) AS x,
                   if(far, freedom, 1) / 2 AS a, if(far, 1, freedom) / 2 AS b FROM tested),
        summed AS (
            SELECT *, CASE WHEN x = 0 THEN 0 WHEN x > 0 THEN list_sum([
                          exp((a + k) * ln(x) + b * ln(1 - x) + lgamma(a + b + k) - lgamma(a + 1 + k) - lgamma(b))
                          FOR k IN range(200 - (40 / ln(x))::BIGINT)]) END AS area FROM shaped)
        SELECT *, CASE WHEN NOT far THEN 1 - area WHEN area < 1e-8 THEN 0 ELSE area END AS p FROM summed)"""


def _load_run_history(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, tables, "training_runs"), load(spark, tables, "run_metrics")


def best_run_per_experiment(spark: SparkSession, tables: str) -> DataFrame:
    """Return the baseline for each experiment's next run: the run with the highest mean ROC-AUC, if any."""
    return gate.next_run_targets(
        load(spark, tables, "experiments"), load(spark, tables, "training_runs")
    )


BEST_RUN_PER_EXPERIMENT_SQL = f"""
SELECT experiment_id, coalesce(runs, 0) AS run_count, runs IS NULL AS is_first, run_id AS best_run_id, best_mean
FROM experiments LEFT JOIN {_BEST_RUNS_SQL} USING (experiment_id)
"""


def best_run_metric_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return the bootstrap ROC-AUC values of each experiment's best run, the baseline for its next t-test."""
    return gate.best_run_entries(*_load_run_history(spark, tables))


BEST_RUN_METRIC_HISTORY_SQL = f"""
SELECT experiment_id, run_id, step, metric_value, {sql.to_utc("logged_at")} AS logged_at
FROM {_BEST_RUNS_SQL} JOIN run_metrics USING (run_id) WHERE metric = 'roc_auc'
"""


def run_t_tests(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each run with the previous run using a t-test on their bootstrap ROC-AUC values."""
    return gate.consecutive_t_tests(*_load_run_history(spark, tables))


_CONSECUTIVE_RUN_PAIRS_SQL = """(
    SELECT run_id, lag(run_id) OVER (PARTITION BY experiment_id ORDER BY started_at, run_id) AS rival_id
    FROM training_runs QUALIFY rival_id IS NOT NULL)"""
RUN_T_TESTS_SQL = f"""
SELECT run_id, rival_id AS previous_run_id, value_count, previous_count, round(t, 6) AS t_value, p AS p_value
FROM {_build_t_test_sql(_CONSECUTIVE_RUN_PAIRS_SQL)}
"""


def gate_decisions(spark: SparkSession, tables: str) -> DataFrame:
    """Return the release gate's decision for each past run, with the reason it was accepted or rejected."""
    return gate.replay_gate(*_load_run_history(spark, tables)).select(
        "run_id",
        "experiment_id",
        "best_run_id",
        "best_mean",
        "p_value",
        "outcome",
        "accepted",
    )


_CHALLENGER_PAIRS_SQL = f"""(
    SELECT run.*, earlier.run_id AS rival_id,
           CASE WHEN earlier.run_id IS NOT NULL THEN coalesce(earlier.mean, 0) END AS best_mean
    FROM {_RUNS_SQL} AS run LEFT JOIN {_RUNS_SQL} AS earlier
      ON earlier.experiment_id = run.experiment_id
     AND (earlier.started_at, earlier.run_id) < (run.started_at, run.run_id)
    QUALIFY row_number() OVER (PARTITION BY run.run_id ORDER BY earlier.mean DESC NULLS LAST, earlier.run_id) = 1)"""
_GATE_OUTCOMES_SQL = f"""(
    SELECT *, CASE WHEN roc_auc_mean IS NULL THEN 'unfinished' WHEN rival_id IS NULL THEN 'first'
                   WHEN mean IS NULL OR mean <= best_mean THEN 'not_higher'
                   WHEN p < 0.05 THEN 'significant' ELSE 'not_significant' END AS outcome,
           outcome IN ('first', 'significant') AS accepted
    FROM {_build_t_test_sql(_CHALLENGER_PAIRS_SQL)})"""
GATE_DECISIONS_SQL = f"""
SELECT run_id, experiment_id, rival_id AS best_run_id, best_mean,
       CASE WHEN outcome LIKE '%significant' THEN p END AS p_value, outcome, accepted
FROM {_GATE_OUTCOMES_SQL}
"""


def deployed_run_per_experiment(spark: SparkSession, tables: str) -> DataFrame:
    """Return each experiment's deployed run and whether a rejected run has raised the baseline above its mean ROC-AUC."""
    return gate.deployed_runs(
        load(spark, tables, "experiments"), *_load_run_history(spark, tables)
    )


DEPLOYED_RUN_PER_EXPERIMENT_SQL = f"""
SELECT experiment_id, count(*) FILTER (accepted) AS releases,
       last(run_id ORDER BY started_at, run_id) FILTER (accepted) AS deployed_run_id,
       last(mean ORDER BY started_at, run_id) FILTER (accepted) AS deployed_mean,
       max(mean) AS best_mean, coalesce(max(mean) > deployed_mean, false) AS bar_raised
FROM experiments LEFT JOIN {_GATE_OUTCOMES_SQL} USING (experiment_id) GROUP BY experiment_id
"""


def run_history_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Check that each run has the 100 bootstrap values the release gate needs and that they match its recorded mean."""
    return gate.audit_runs(*_load_run_history(spark, tables))


RUN_HISTORY_AUDIT_SQL = f"""
SELECT run_id, count(step) AS entries, count(*) FILTER (isfinite(metric_value)) AS finite_values,
       (100 - count(DISTINCT step) FILTER (isfinite(metric_value) AND step BETWEEN 0 AND 99))::INT AS missing_steps,
       abs(avg(metric_value) FILTER (isfinite(metric_value)) - any_value(mean)) <= 1e-9 AS mean_matches,
       entries = 100 AND missing_steps = 0 AND coalesce(mean_matches, false) AS sound
FROM {_RUNS_SQL} LEFT JOIN (SELECT * FROM run_metrics WHERE metric = 'roc_auc') USING (run_id) GROUP BY run_id
"""


def merge_run_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the streamed metric log into a table, deduplicating retried and late writes by run, metric and step."""
    metric_history = MetricHistory(spark, new_scratch_path(spark, "metric-history"))
    backfill(load(spark, tables, "run_metrics"), ["logged_at"], metric_history.start)
    return metric_history.read()


MERGE_RUN_METRICS_SQL = f"""
SELECT run_id, metric, step, metric_value, {sql.to_utc("logged_at")} AS logged_at FROM run_metrics
QUALIFY row_number() OVER (
    PARTITION BY run_id, metric, step ORDER BY run_metrics.logged_at DESC, metric_value DESC NULLS LAST) = 1
"""
