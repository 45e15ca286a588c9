-- needs: reconciled_orders, attribution_detail
SELECT o.site, o.order_date, CAST(count(DISTINCT o.order_id) AS BIGINT) AS tracked_orders,
       CAST(count(DISTINCT o.order_id) FILTER (WHERE o.order_id IN (SELECT order_id FROM attribution_detail WHERE order_id IS NOT NULL)) AS BIGINT) AS credited_orders,
       CAST(count(DISTINCT o.order_id) FILTER (WHERE o.order_id IN (SELECT order_id FROM attribution_detail WHERE within_168h)) AS BIGINT) AS credited_168h
FROM reconciled_orders o GROUP BY o.site, o.order_date
