-- needs: landing_touches
SELECT event_label, any_value(target_type) AS target_type, any_value(target_id) AS target_id,
       CAST(count(DISTINCT session_id) AS BIGINT) AS sessions
FROM landing_touches
WHERE coalesce(target_type IN ('L1', 'L2', 'L3', 'DEAL'), false) = false
   OR (CASE WHEN regexp_full_match(target_id, '[+-]?[0-9]+') THEN TRY_CAST(target_id AS BIGINT) END) IS NULL
GROUP BY event_label
