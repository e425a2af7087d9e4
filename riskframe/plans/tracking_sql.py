"""DuckDB SQL equivalents of the experiment tracking, tuning and model registry jobs."""

from riskframe.plans.cleaning_sql import finite, number
from riskframe.plans.evaluation_sql import RUN_METRICS
from riskframe.plans.statistics_sql import union_over_columns
from riskframe.schema import METRICS

_WITH_RUNS = f"""
    WITH runs AS (
        SELECT * REPLACE ({", ".join(f"{finite(name)} AS {name}" for name in METRICS)})
        FROM experiment_runs)"""

LEADERBOARD = f"""{_WITH_RUNS}
    SELECT run_id, experiment_name, attempt_id, run_name,
        row_number() OVER (attempt ORDER BY started_at, run_id)::INTEGER AS run_seq,
        {", ".join(METRICS)},
        macro_f1 IS NOT NULL AND row_number() OVER (
            attempt ORDER BY macro_f1 DESC NULLS LAST, started_at, run_id) = 1 AS is_best
    FROM runs WINDOW attempt AS (PARTITION BY experiment_name, attempt_id)"""

_BEST_BY_METRIC = """
    SELECT experiment_name, '{0}' AS metric_name, if({0} IS NULL, NULL, run_id) AS run_id,
        if({0} IS NULL, NULL, run_name) AS run_name, {0} AS metric_value
    FROM runs
    QUALIFY row_number() OVER (
        PARTITION BY experiment_name
        ORDER BY {0} DESC NULLS LAST, started_at DESC, runs.run_id) = 1"""
BEST_RUNS = f"{_WITH_RUNS} {union_over_columns(METRICS, _BEST_BY_METRIC)}"

ATTEMPT_GAINS = f"""{_WITH_RUNS},
    attempts AS (
        SELECT experiment_name, attempt_id, min(started_at) AS begun_at,
            max(macro_f1) AS best_macro_f1
        FROM runs GROUP BY experiment_name, attempt_id)
    SELECT *,
        max(best_macro_f1) OVER (
            PARTITION BY experiment_name ORDER BY begun_at, attempt_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_best,
        best_macro_f1 - earlier_best AS gain,
        best_macro_f1 IS NOT NULL AND (earlier_best IS NULL OR gain > 0) AS improved
    FROM attempts"""


def _last_value(param_name: str) -> str:
    return f"([p.param_value FOR p IN params IF p.param_name = '{param_name}'])[-1]"


RUN_PARAMETERS = f"""
    SELECT run_id, {_last_value("model_type")} AS model_type,
        {number(_last_value("test_size"))} AS test_size,
        {number(_last_value("cv_mean"))} AS cv_mean,
        {number(_last_value("cv_std"))} AS cv_std,
        {number(_last_value("n_trials"))} AS n_trials,
        coalesce(list_unique([p.param_name FOR p IN params]), 0)::INTEGER AS n_params
    FROM experiment_runs"""

_WITH_TRIALS = """
    WITH folds AS (
        SELECT DISTINCT *,
            CASE WHEN fold_no BETWEEN 0 AND 4 AND isfinite(fold_f1) THEN fold_f1 END AS score
        FROM tuning_trials),
    trials AS (
        SELECT run_id, trial_no, count(score)::INTEGER AS n_folds,
            CASE WHEN n_folds = 5 THEN avg(score) END AS cv_mean,
            CASE WHEN n_folds = 5 THEN stddev_pop(score) END AS cv_std
        FROM folds GROUP BY run_id, trial_no)"""

SEARCH_PROGRESS = f"""{_WITH_TRIALS}
    SELECT *, max(cv_mean) OVER (PARTITION BY run_id ORDER BY trial_no) AS best_so_far
    FROM trials"""

BEST_TRIALS = f"""{_WITH_TRIALS},
    best AS (
        SELECT run_id, trial_no, count(*) OVER run AS n_trials,
            count(cv_mean) OVER run AS n_complete, round(cv_mean, 4) AS best_cv_macro_f1
        FROM trials WINDOW run AS (PARTITION BY run_id)
        QUALIFY row_number() OVER (run ORDER BY round(cv_mean, 10) DESC NULLS LAST, trial_no) = 1)
    SELECT best.*, params.* FROM best JOIN folds USING (run_id, trial_no)
    WHERE n_complete > 0 AND fold_no = 0"""

CHAMPION_OVERVIEW = f"""{_WITH_RUNS},
    models AS (
        SELECT model_name, count(*) AS n_versions, max(version_no) AS latest_version_no,
            max(version_no) FILTER (alias_name = 'champion') AS champion_version_no,
            last(run_id ORDER BY version_no, version_id) FILTER (alias_name = 'champion') AS run_id
        FROM model_versions GROUP BY model_name)
    SELECT models.*, run_name, macro_f1, model_uri FROM models LEFT JOIN runs USING (run_id)"""

MERGED_RUN_LOG = f"""{_WITH_RUNS}
    SELECT run_id, experiment_name, run_name,
        {", ".join(f"coalesce(fresh.{name}, runs.{name}) AS {name}" for name in METRICS)},
        CASE WHEN runs.run_id IS NULL THEN 'inserted' WHEN fresh.run_id IS NULL THEN 'kept'
            ELSE 'updated' END AS merge_action
    FROM runs FULL JOIN ({RUN_METRICS}) fresh USING (run_id)"""

VERSIONS_AFTER_PROMOTION = f"""{_WITH_RUNS},
    closed AS (SELECT experiment_name, attempt_id FROM runs JOIN model_versions USING (run_id)),
    winners AS (
        SELECT * FROM runs ANTI JOIN closed USING (experiment_name, attempt_id)
        WHERE macro_f1 IS NOT NULL AND model_uri IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY experiment_name, attempt_id
            ORDER BY macro_f1 DESC, started_at, run_id) = 1),
    registered AS (
        SELECT model_name, version_no, run_id, false AS is_new, alias_name, version_id
        FROM model_versions
        UNION ALL
        SELECT experiment_name,
            row_number() OVER (PARTITION BY experiment_name ORDER BY started_at, run_id) + coalesce(
                (SELECT max(version_no) FROM model_versions WHERE model_name = experiment_name), 0),
            run_id, true, 'champion', NULL
        FROM winners)
    SELECT model_name, version_no, run_id, is_new,
        alias_name IS NOT DISTINCT FROM 'champion' AND row_number() OVER (
            PARTITION BY model_name, alias_name
            ORDER BY version_no DESC, version_id DESC) = 1 AS is_champion
    FROM registered"""
