-- needs: reconciled_orders, attribution_detail, match_targets
SELECT DISTINCT o.order_id, o.site, o.order_date,
       CASE WHEN o.order_id IN (SELECT order_id FROM match_targets) THEN 'lost_on_join' ELSE 'no_match' END AS reason
FROM reconciled_orders o
WHERE o.order_id NOT IN (SELECT order_id FROM attribution_detail WHERE order_id IS NOT NULL)
