"""DuckDB reference queries for the holdout evaluation jobs."""

_WITH_SCORES = """
    WITH scores AS (
        SELECT DISTINCT *,
            CASE greatest(p_good, p_poor, p_standard)
                WHEN p_good THEN 'Good' WHEN p_poor THEN 'Poor' ELSE 'Standard' END AS predicted,
            round(greatest(p_good, p_poor, p_standard), 4) AS confidence
        FROM holdout_scores WHERE isfinite(p_good) AND isfinite(p_poor) AND isfinite(p_standard))"""

# Append to a WITH clause that defines a ``pairs`` CTE with run_id, truth and predicted.
CLASS_METRICS_CTES = """
    all_classes AS (
        SELECT run_id, class_name, count(*) AS n_rows,
            count(*) FILTER (truth = class_name) AS n_true,
            count(*) FILTER (predicted = class_name) AS n_predicted,
            count(*) FILTER (truth = class_name AND predicted = class_name) AS n_hits,
            count(*) FILTER (truth = class_name AND predicted = 'Good') AS n_good,
            count(*) FILTER (truth = class_name AND predicted = 'Poor') AS n_poor,
            count(*) FILTER (truth = class_name AND predicted = 'Standard') AS n_standard
        FROM (SELECT *, unnest(['Good', 'Poor', 'Standard']) AS class_name FROM pairs)
        GROUP BY run_id, class_name),
    class_lines AS (
        SELECT *, coalesce(n_hits / nullif(n_predicted, 0), 0) AS p,
            coalesce(n_hits / nullif(n_true, 0), 0) AS r, 2 * n_hits / (n_true + n_predicted) AS f
        FROM all_classes WHERE n_true + n_predicted > 0),
    metrics AS (
        SELECT run_id, n_rows, round(sum(n_hits) / n_rows, 4) AS accuracy,
            round(avg(f), 4) AS macro_f1, round(avg(p), 4) AS macro_precision,
            round(avg(r), 4) AS macro_recall
        FROM class_lines GROUP BY run_id, n_rows),
    reports AS (
        SELECT run_id, class_name AS line_name, p AS precision_score, r AS recall_score,
            f AS f1_score, n_true AS support
        FROM class_lines
        UNION ALL
        SELECT run_id, 'macro avg', avg(p), avg(r), avg(f), n_rows
        FROM class_lines GROUP BY run_id, n_rows
        UNION ALL
        SELECT run_id, 'weighted avg', sum(p * n_true) / n_rows, sum(r * n_true) / n_rows,
            sum(f * n_true) / n_rows, n_rows
        FROM class_lines GROUP BY run_id, n_rows)"""

_WITH_PAIRS = f"""{_WITH_SCORES},
    pairs AS (
        SELECT scores.*, credit_score AS truth FROM scores JOIN credit_records USING (row_id)
        WHERE credit_score IN ('Good', 'Poor', 'Standard')),
    {CLASS_METRICS_CTES}"""

DECODED_SCORES = f"""{_WITH_SCORES}
    SELECT run_id, row_id, list_position(['Good', 'Poor', 'Standard'], predicted) - 1 AS label_code,
        predicted AS predicted_class, confidence, round(p_good, 4) AS p_good,
        round(p_poor, 4) AS p_poor, round(p_standard, 4) AS p_standard
    FROM scores"""

RANKED_CLASSES = f"""{_WITH_SCORES}
    SELECT run_id, row_id, class_name, round(p, 4) AS probability,
        row_number() OVER (PARTITION BY run_id, row_id ORDER BY p DESC, class_name)::INTEGER
            AS class_rank
    FROM (
        SELECT run_id, row_id, unnest(['Good', 'Poor', 'Standard']) AS class_name,
            unnest([p_good, p_poor, p_standard]) AS p
        FROM scores)"""

RUN_METRICS = f"{_WITH_PAIRS} SELECT * FROM metrics"

CONFUSION_MATRICES = f"""{_WITH_PAIRS}
    SELECT run_id, class_name AS true_class, n_good, n_poor, n_standard FROM class_lines"""

CLASSIFICATION_REPORTS = f"{_WITH_PAIRS} SELECT * FROM reports"

TOP_CORRECT_PREDICTIONS = f"""{_WITH_PAIRS}
    SELECT run_id, truth AS class_name, first(row_id ORDER BY confidence DESC, row_id) AS row_id,
        max(confidence) AS confidence, count(*) AS n_correct
    FROM pairs WHERE truth = predicted GROUP BY run_id, truth"""

ZERO_RECALL_CLASSES = f"""{_WITH_PAIRS}
    SELECT run_id, class_name, n_true, n_predicted FROM all_classes WHERE n_hits = 0"""
