-- needs: attribution_detail, landing_touches, order_gmv, reconciled_orders
WITH clicks AS (
    SELECT site, target_type, TRY_CAST(target_id AS BIGINT) AS target_num, session_id, NULL::BIGINT AS sold, NULL::BIGINT AS earned
    FROM landing_touches
    WHERE target_type IN ('L1', 'L2', 'L3', 'DEAL') AND regexp_full_match(target_id, '[+-]?[0-9]+')
), sales AS (
    SELECT site, 'L1' AS target_type, id_l1 AS target_num, order_id AS sold FROM reconciled_orders
    UNION SELECT site, 'L2', id_l2, order_id FROM reconciled_orders
    UNION SELECT site, 'L3', id_l3, order_id FROM reconciled_orders
    UNION SELECT site, 'DEAL', unnest(deals), order_id FROM reconciled_orders
), earnings AS (
    SELECT DISTINCT site, target_type, TRY_CAST(target_id AS BIGINT) AS target_num, order_id AS earned
    FROM attribution_detail WHERE order_id IS NOT NULL
), facts AS (
    FROM clicks UNION ALL BY NAME FROM sales UNION ALL BY NAME FROM earnings
), worth AS (
    SELECT order_id, coalesce(max(gmv), 0) AS gmv FROM order_gmv GROUP BY order_id
)
SELECT site, target_type, target_num, count(DISTINCT session_id) AS sessions,
       count(sold) AS orders, coalesce(sum(s.gmv), 0)::DECIMAL(38, 2) AS gmv,
       count(earned) AS credited_orders, coalesce(sum(e.gmv), 0)::DECIMAL(38, 2) AS credited_gmv
FROM facts LEFT JOIN worth AS s ON sold = s.order_id LEFT JOIN worth AS e ON earned = e.order_id
WHERE target_num IS NOT NULL
GROUP BY site, target_type, target_num
