-- needs: scan_sessions
WITH hits AS (
    SELECT DISTINCT site, visitor_id, visit_start, visit_start * 1000 + hit.time_ms AS ms
    FROM (SELECT *, unnest(hits) AS hit FROM scan_sessions) WHERE hit.time_ms IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > 1800000) OVER (PARTITION BY site, visitor_id ORDER BY ms) AS visit
    FROM (SELECT *, ms - lag(ms) OVER (PARTITION BY site, visitor_id ORDER BY ms) AS gap FROM hits)
), given AS (
    SELECT site, visitor_id, visit_start, count(DISTINCT visit) > 1 AS split FROM numbered GROUP BY ALL
)
SELECT site, visitor_id, min(ms) AS start_ms, max(ms) AS end_ms, count(DISTINCT visit_start) AS given_visits,
       count(DISTINCT visit_start) FILTER (split) AS split_visits
FROM numbered JOIN given USING (site, visitor_id, visit_start)
GROUP BY site, visitor_id, visit
