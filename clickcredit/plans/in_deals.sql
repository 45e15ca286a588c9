-- needs: landing_touches, reconciled_orders
WITH deals_clicked AS (
    SELECT DISTINCT visitor_id, site,
           CASE WHEN regexp_full_match(target_id, '[+-]?[0-9]+') THEN TRY_CAST(target_id AS BIGINT) END AS deal_num
    FROM landing_touches WHERE target_type = 'DEAL'
)
SELECT DISTINCT o.order_id, d.deal_num, coalesce(list_contains(o.deals, d.deal_num), false) AS in_deals
FROM reconciled_orders o JOIN deals_clicked d ON o.visitor_id = d.visitor_id AND o.site = d.site
WHERE d.deal_num IS NOT NULL
