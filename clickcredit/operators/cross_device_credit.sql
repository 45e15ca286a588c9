-- needs: landing_touches, order_targets, reconciled_orders, unattributed_orders
WITH owners AS (
    SELECT DISTINCT visitor_id, site, buyer_id FROM reconciled_orders
    WHERE buyer_id IS NOT NULL
      AND visitor_id IN (SELECT visitor_id FROM reconciled_orders GROUP BY ALL HAVING count(DISTINCT buyer_id) = 1)
), clicks AS (
    SELECT *, TRY_CAST(target_id AS BIGINT) AS target_num FROM landing_touches JOIN owners USING (visitor_id, site)
    WHERE regexp_full_match(target_id, '[+-]?[0-9]+')
), wanted AS (
    SELECT DISTINCT order_id, o.site, o.buyer_id, o.track_time, target_type, target_num
    FROM reconciled_orders AS o JOIN order_targets USING (order_id)
    WHERE order_id IN (SELECT order_id FROM unattributed_orders)
)
SELECT DISTINCT order_id, event_label, site, buyer_id, touch_time, track_time
FROM wanted JOIN clicks USING (site, buyer_id, target_type, target_num)
WHERE touch_time <= track_time
  AND (order_id, visitor_id) NOT IN (SELECT (order_id, visitor_id) FROM reconciled_orders)
QUALIFY touch_time = max(touch_time) OVER (PARTITION BY order_id)
