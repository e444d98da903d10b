SELECT decision_id, decided_at AS event_time, 'GOVERNANCE' AS agent,
       CASE upper(trim(decision, ' ')) WHEN 'APPROVED' THEN 'FIX_APPROVED' WHEN 'REJECTED' THEN 'FIX_REJECTED'
            ELSE 'FIX_PENDING_APPROVAL' END AS action,
       table_name, issue_type, note AS detail, decided_by AS actor
FROM steward_decisions
