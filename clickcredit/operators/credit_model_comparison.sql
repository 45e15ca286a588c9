-- needs: attribution_detail, match_targets
WITH won AS (
    SELECT order_id, coalesce(max(gmv), 0) AS gmv, list(DISTINCT event_label) AS last_labels
    FROM attribution_detail WHERE order_id IS NOT NULL GROUP BY order_id
), path AS (
    SELECT DISTINCT order_id, session_date, touch_time, site, visitor_id, session_id, event_label, platform
    FROM match_targets SEMI JOIN won USING (order_id)
), steps AS (
    SELECT order_id, site, event_label,
           count(*) / (SELECT count(*) FROM path AS whole WHERE whole.order_id = path.order_id) AS part,
           min(touch_time) = (SELECT min(touch_time) FROM path AS whole WHERE whole.order_id = path.order_id) AS is_first
    FROM path GROUP BY order_id, site, event_label
)
SELECT site, event_label,
       count(*) FILTER (list_contains(last_labels, event_label)) AS last_touch_orders,
       count(*) FILTER (is_first) AS first_touch_orders,
       sum(part) AS linear_orders,
       coalesce(sum(gmv) FILTER (list_contains(last_labels, event_label)), 0)::DECIMAL(38, 2) AS last_touch_gmv,
       coalesce(sum(gmv) FILTER (is_first), 0)::DECIMAL(38, 2) AS first_touch_gmv,
       sum(part * gmv::DOUBLE) AS linear_gmv
FROM steps JOIN won USING (order_id)
GROUP BY site, event_label
