-- needs: landing_touches, reconciled_orders
WITH spans AS (
    SELECT site, visitor_id, touch_time, count(*) OVER next_minutes AS span FROM landing_touches WHERE touch_time IS NOT NULL
    WINDOW next_minutes AS (PARTITION BY site, visitor_id ORDER BY touch_time
                            RANGE BETWEEN CURRENT ROW AND INTERVAL 10 MINUTES FOLLOWING)
), covered AS (
    SELECT *, max(span) OVER last_minutes > 15 AS in_burst, max(span) OVER (PARTITION BY site, visitor_id) AS peak FROM spans
    WINDOW last_minutes AS (PARTITION BY site, visitor_id ORDER BY touch_time
                            RANGE BETWEEN INTERVAL 10 MINUTES PRECEDING AND CURRENT ROW)
)
SELECT site, visitor_id, count(*) AS clicks, any_value(peak) AS peak_clicks, min(touch_time) FILTER (span = peak) AS peak_time,
       count(*) FILTER (in_burst) AS burst_clicks,
       (SELECT count(DISTINCT order_id) FROM reconciled_orders AS o WHERE (o.site, o.visitor_id) = (c.site, c.visitor_id)) AS orders
FROM covered AS c WHERE peak > 15 GROUP BY site, visitor_id
