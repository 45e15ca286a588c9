-- needs: attribution_detail, run_window
WITH days AS (
    SELECT site, event_label, session_date AS day, count(DISTINCT session_id) AS s,
           count(DISTINCT transaction_id) FILTER (within_24h) AS t
    FROM attribution_detail, run_window WHERE session_date <= as_of - 3 GROUP BY ALL
), sums AS (
    SELECT a.site, a.event_label, a.day, sum(b.s) FILTER (b.day <= a.day) AS s, coalesce(sum(b.t) FILTER (b.day <= a.day), 0) AS t,
           sum(b.s) AS all_s, sum(b.t) AS all_t
    FROM days AS a JOIN days AS b USING (site, event_label) GROUP BY ALL
)
SELECT site, event_label, CASE WHEN excess > 0 THEN day END AS last_old_day,
       CASE WHEN excess > 0 THEN t / s ELSE all_t / all_s END AS rate_before,
       CASE WHEN excess > 0 THEN (all_t - t) / (all_s - s) END AS rate_after,
       excess / all_s / sqrt(all_t) AS strength, excess / all_s / sqrt(all_t) > 1.63 AS shifted
FROM (SELECT *, abs(t * all_s - all_t * s) AS excess FROM sums WHERE all_t > 0)
QUALIFY row_number() OVER (PARTITION BY site, event_label ORDER BY excess DESC, day) = 1
