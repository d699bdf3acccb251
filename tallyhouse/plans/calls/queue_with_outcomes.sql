SELECT q.*, status AS outcome_status, note AS outcome_note
FROM rule_call_queue AS q LEFT JOIN latest_outcome AS o ON CAST(o.customer_id AS VARCHAR) = q.customer_id
