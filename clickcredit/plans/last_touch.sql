-- needs: match_targets
SELECT DISTINCT * EXCLUDE (rnk) FROM (
    SELECT *, rank() OVER (PARTITION BY order_id ORDER BY touch_time DESC) AS rnk FROM match_targets
) WHERE rnk = 1
