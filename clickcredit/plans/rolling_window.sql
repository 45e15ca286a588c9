-- needs: run_window
SELECT 'order_facts' AS table_name, CAST(count(*) FILTER (WHERE o.order_date BETWEEN w.lo AND w.hi) AS BIGINT) AS rows FROM order_facts o, run_window w
UNION ALL
SELECT 'packs', CAST(count(*) FILTER (WHERE CAST(p.created_at AS DATE) BETWEEN w.lo AND w.hi) AS BIGINT) FROM packs p, run_window w
UNION ALL
SELECT 'tracked_purchases', CAST(count(*) FILTER (WHERE t.date BETWEEN w.lo AND w.hi) AS BIGINT) FROM tracked_purchases t, run_window w
UNION ALL
SELECT 'web_sessions', CAST(count(*) FILTER (WHERE s.date BETWEEN w.lo AND w.hi) AS BIGINT) FROM web_sessions s, run_window w
