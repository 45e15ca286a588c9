-- needs: landing_touches, order_targets
SELECT DISTINCT session_id, session_date, touch_time, site, visitor_id, event_label, platform, target_type, target_id,
       order_id, transaction_id, tracking_session_id, checkout_type, track_time
FROM order_targets
JOIN (
    SELECT *, TRY_CAST(target_id AS BIGINT) AS target_num
    FROM landing_touches
    WHERE regexp_full_match(target_id, '[+-]?[0-9]+')
) AS clicks USING (visitor_id, site, target_type, target_num)
WHERE touch_time <= track_time
