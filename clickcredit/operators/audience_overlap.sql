-- needs: landing_touches
WITH audience AS (
    SELECT DISTINCT site, event_label, visitor_id FROM landing_touches WHERE visitor_id IS NOT NULL
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY site, event_label) AS visitors FROM audience
)
SELECT a.site, a.event_label AS label_a, b.event_label AS label_b,
       any_value(a.visitors) AS visitors_a, any_value(b.visitors) AS visitors_b, count(*) AS shared_visitors
FROM sized AS a JOIN sized AS b ON a.site = b.site AND a.visitor_id = b.visitor_id AND a.event_label < b.event_label
GROUP BY a.site, a.event_label, b.event_label HAVING count(*) >= 3
