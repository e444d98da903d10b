-- The current valid decision per (table_name, issue_type).
WITH latest AS (
    SELECT table_name, issue_type, upper(trim(decision, ' ')) AS decision, decision_id, decided_by, decided_at,
           row_number() OVER (PARTITION BY table_name, issue_type ORDER BY decided_at DESC, decision_id DESC) AS rn
    FROM steward_decisions WHERE upper(trim(decision, ' ')) IN ('APPROVED', 'REJECTED')
)
SELECT table_name, issue_type, decision, decision_id, decided_by, decided_at FROM latest WHERE rn = 1
