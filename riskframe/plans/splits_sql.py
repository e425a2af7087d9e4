"""DuckDB SQL for the label summary. Splits are pseudo-random, so tests check their invariants."""

LABEL_SUMMARY = """
    SELECT credit_score, (row_number() OVER (ORDER BY credit_score) - 1)::INTEGER AS label_code,
        n_rows, sum(n_rows) OVER () / (count(*) OVER () * n_rows) AS class_weight,
        credit_score IN ('Good', 'Poor', 'Standard') AS is_known
    FROM (
        SELECT credit_score, count(*) AS n_rows FROM credit_records
        WHERE credit_score IS NOT NULL GROUP BY credit_score)"""
