-- needs: landing_touches, last_touch
WITH credited AS (
    SELECT DISTINCT session_id, session_date, touch_time, site, visitor_id, event_label, platform, target_type, target_id,
           order_id, transaction_id
    FROM last_touch
    WHERE platform IS NOT NULL
)
FROM credited
UNION ALL BY NAME
SELECT * FROM landing_touches
ANTI JOIN credited USING (session_date, touch_time, site, visitor_id, event_label, platform, target_type, target_id)
