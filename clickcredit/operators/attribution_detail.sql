-- needs: landing_touches, last_touch, reconciled_orders
WITH credited AS (
    SELECT DISTINCT w.session_date, w.touch_time, w.site, w.visitor_id, w.session_id, w.event_label, w.platform,
           w.target_id, w.target_type,
           o.* EXCLUDE (site, visitor_id, deals),
           CASE WHEN gmv_flag THEN round(qty::DECIMAL(19, 0) * unit_price * usd_ratio, 2) ELSE 0 END::DECIMAL(38, 2) AS gmv,
           date_sub('hour', w.touch_time, o.track_time) AS hours
    FROM last_touch AS w
    JOIN reconciled_orders AS o
      ON (w.order_id, w.visitor_id, w.site, w.transaction_id, w.track_time)
       = (o.order_id, o.visitor_id, o.site, o.transaction_id, o.track_time)
    WHERE w.platform IS NOT NULL
)
SELECT session_date, touch_time, site, visitor_id, session_id, event_label, platform, target_id, target_type,
       transaction_id, checkout_type, tracking_session_id, track_time, track_date, revenue, unit_price, gmv_flag, qty,
       usd_ratio, order_date, buyer_id, order_id, item_key, pack_id, id_l1, name_l1, id_l2, name_l2, id_l3, name_l3, gmv,
       hours <= 24 AS within_24h, hours <= 48 AS within_48h, hours <= 72 AS within_72h, hours <= 168 AS within_168h
FROM credited
UNION ALL BY NAME
SELECT * FROM landing_touches
ANTI JOIN credited USING (session_date, touch_time, site, visitor_id, event_label, platform, target_id, target_type)
