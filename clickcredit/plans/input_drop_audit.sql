-- needs: run_window
WITH o AS (
    SELECT CASE WHEN NOT coalesce(order_date BETWEEN w.lo AND w.hi, false) THEN 'out_of_window'
                WHEN NOT coalesce(trim(upper(site), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) IN ('MLA', 'MLB', 'MLM', 'MCO'), false) THEN 'market'
                WHEN NOT coalesce(item.supermarket = true, false) THEN 'not_supermarket'
                WHEN NOT coalesce(status <> 'cancelled', false) THEN 'status' END AS reason
    FROM order_facts, run_window w
), p AS (
    SELECT pack_id, purchase_id,
           CASE WHEN NOT coalesce(CAST(created_at AS DATE) BETWEEN w.lo AND w.hi, false) THEN 'out_of_window' END AS reason
    FROM packs, run_window w
), t AS (
    SELECT tp.*, trim(upper(item_id), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS norm_item,
           CASE WHEN NOT coalesce(date BETWEEN w.lo AND w.hi, false) THEN 'out_of_window'
                WHEN NOT coalesce(business_unit = 'ML', false) THEN 'business_unit'
                WHEN NOT coalesce(site IN ('MLA', 'MLB', 'MLM', 'MCO'), false) THEN 'market' END AS reason
    FROM tracked_purchases tp, run_window w
), s AS (
    SELECT CASE WHEN NOT coalesce(date BETWEEN w.lo AND w.hi, false) THEN 'out_of_window'
                WHEN NOT coalesce(business_unit = 'ML', false) THEN 'business_unit'
                WHEN NOT coalesce(site IN ('MLA', 'MLB', 'MLM', 'MCO'), false) THEN 'market' END AS reason
    FROM web_sessions, run_window w
), counted AS (
    SELECT 'order_facts' AS table_name, reason, count(*) AS rows FROM o WHERE reason IS NOT NULL GROUP BY reason
    UNION ALL SELECT 'packs', reason, count(*) FROM p WHERE reason IS NOT NULL GROUP BY reason
    UNION ALL SELECT 'packs', 'duplicate', count(*) - (SELECT count(*) FROM (SELECT DISTINCT pack_id, purchase_id FROM p WHERE reason IS NULL))
              FROM p WHERE reason IS NULL
    UNION ALL SELECT 'tracked_purchases', reason, count(*) FROM t WHERE reason IS NOT NULL GROUP BY reason
    UNION ALL SELECT 'tracked_purchases', 'duplicate', count(*) - (SELECT count(*) FROM (
                  SELECT DISTINCT date, site, visitor_id, session_id, track_time, transaction_id, checkout_type,
                         quantity, revenue_micros, norm_item FROM t WHERE reason IS NULL))
              FROM t WHERE reason IS NULL
    UNION ALL SELECT 'web_sessions', reason, count(*) FROM s WHERE reason IS NOT NULL GROUP BY reason
)
SELECT table_name, reason, CAST(rows AS BIGINT) AS rows FROM counted WHERE rows > 0
