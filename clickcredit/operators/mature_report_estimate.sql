-- needs: attribution_report, attribution_detail, run_window
WITH credits AS (
    SELECT *, date_diff('day', session_date, track_date) AS age FROM attribution_detail WHERE within_168h
), firsts AS (
    SELECT site, session_date AS day, min(age) AS age, 't' AS kind, 1 AS gain FROM credits
    WHERE transaction_id IS NOT NULL GROUP BY site, session_date, event_label, platform, transaction_id
    UNION ALL
    SELECT site, session_date, min(age), 'b', 1 FROM credits
    WHERE buyer_id IS NOT NULL GROUP BY site, session_date, event_label, platform, buyer_id
    UNION ALL
    SELECT site, session_date, min(age), 'i', 1 FROM credits
    WHERE item_key IS NOT NULL GROUP BY site, session_date, event_label, platform, item_key
    UNION ALL
    SELECT site, session_date, age, 'g', coalesce(gmv, 0)::DOUBLE FROM credits
), chances AS (
    SELECT r.site, a.age, sum(r.total_sessions) AS sessions
    FROM attribution_report AS r, run_window, range(9) AS a(age)
    WHERE r.event_date + a.age::INTEGER < as_of GROUP BY ALL
), rates AS (
    SELECT c.site, c.age, kind, coalesce(sum(gain), 0) / any_value(sessions) AS rate
    FROM chances AS c CROSS JOIN (VALUES ('t'), ('b'), ('i'), ('g')) AS kinds(kind)
    LEFT JOIN (SELECT f.* FROM firsts AS f, run_window WHERE day + age::INTEGER < as_of) AS f USING (site, age, kind)
    GROUP BY ALL
), ahead AS (
    SELECT r.site, r.event_date, k.kind, CASE WHEN count(*) = count(rate) THEN sum(rate) END AS more
    FROM (SELECT DISTINCT site, event_date FROM attribution_report) AS r
    CROSS JOIN run_window CROSS JOIN range(9) AS a(age) CROSS JOIN (VALUES ('t'), ('b'), ('i'), ('g')) AS k(kind)
    LEFT JOIN rates ON rates.site = r.site AND rates.age = a.age AND rates.kind = k.kind
    WHERE r.event_date + a.age::INTEGER >= as_of GROUP BY ALL
), wide AS (
    SELECT site, event_date, max(more) FILTER (kind = 't') AS t, max(more) FILTER (kind = 'b') AS b,
           max(more) FILTER (kind = 'i') AS i, max(more) FILTER (kind = 'g') AS g
    FROM ahead GROUP BY ALL
)
SELECT event_label, platform, r.site, r.event_date, r.event_date <= as_of - 9 AS complete, total_sessions,
       transactions_168h, CASE WHEN r.event_date <= as_of - 9 THEN 0 ELSE t END * total_sessions + transactions_168h AS expected_transactions_168h,
       buyers_168h, CASE WHEN r.event_date <= as_of - 9 THEN 0 ELSE b END * total_sessions + buyers_168h AS expected_buyers_168h,
       items_168h, CASE WHEN r.event_date <= as_of - 9 THEN 0 ELSE i END * total_sessions + items_168h AS expected_items_168h,
       gmv_168h, CASE WHEN r.event_date <= as_of - 9 THEN 0 ELSE g END * total_sessions + gmv_168h::DOUBLE AS expected_gmv_168h
FROM attribution_report AS r CROSS JOIN run_window LEFT JOIN wide ON wide.site = r.site AND wide.event_date = r.event_date
