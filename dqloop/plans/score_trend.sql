WITH stored AS (
    SELECT * FROM score_history
    QUALIFY row_number() OVER (PARTITION BY run_id, run_label, table_name ORDER BY captured_at DESC, score_id DESC) = 1
),
followed AS (
    SELECT *, lag(health_score) OVER (PARTITION BY run_label, table_name ORDER BY captured_at, run_id) AS previous_score FROM stored
)
SELECT run_id, run_label, table_name, captured_at, health_score, business_risk, previous_score,
       health_score - previous_score AS change
FROM followed
