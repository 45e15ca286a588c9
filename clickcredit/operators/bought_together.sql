-- needs: scan_orders, semi_join_packs
WITH lines AS (
    SELECT DISTINCT o.site, CAST(coalesce(p.purchase_id, o.order_id) AS VARCHAR) AS transaction_id, o.id_l3
    FROM scan_orders AS o LEFT JOIN semi_join_packs AS p ON o.pack_id = p.pack_id
), markets AS (
    SELECT site, count(*) AS purchases FROM (SELECT DISTINCT site, transaction_id FROM lines) GROUP BY site
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY site, id_l3) AS purchases FROM lines WHERE id_l3 IS NOT NULL
)
SELECT site, a.id_l3 AS category_a, b.id_l3 AS category_b,
       any_value(a.purchases) AS purchases_a, any_value(b.purchases) AS purchases_b, count(*) AS purchases_both,
       count(*) * any_value(m.purchases) / (any_value(a.purchases) * any_value(b.purchases)) AS lift
FROM sized AS a JOIN sized AS b USING (site) JOIN markets AS m USING (site)
WHERE a.transaction_id IS NOT DISTINCT FROM b.transaction_id AND a.id_l3 < b.id_l3
GROUP BY site, a.id_l3, b.id_l3
