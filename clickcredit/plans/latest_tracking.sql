-- needs: reconcile_purchases
SELECT * EXCLUDE (rnk) FROM (
    SELECT *, rank() OVER (PARTITION BY order_id ORDER BY track_time DESC NULLS LAST) AS rnk FROM reconcile_purchases
) WHERE rnk = 1
