WITH runs AS (
    SELECT run_id, min(captured_at) AS captured_at, row_number() OVER (ORDER BY min(captured_at), run_id) AS number
    FROM stored_quarantine GROUP BY run_id
),
records AS (SELECT DISTINCT source_table, record FROM stored_quarantine),
held AS (
    SELECT r.source_table, u.run_id, u.captured_at, u.number, count(q.entry_id) AS n, r.record
    FROM records r CROSS JOIN runs u
    LEFT JOIN stored_quarantine q ON q.run_id = u.run_id AND q.source_table = r.source_table AND q.record IS NOT DISTINCT FROM r.record
    GROUP BY ALL
),
followed AS (
    SELECT *, n - coalesce(lag(n) OVER (PARTITION BY source_table, record ORDER BY number), 0) AS change FROM held
)
SELECT run_id, source_table, captured_at, sum(greatest(change, 0))::BIGINT AS quarantined,
       sum(greatest(-change, 0))::BIGINT AS released, sum(n)::BIGINT AS held
FROM followed GROUP BY run_id, source_table, captured_at
