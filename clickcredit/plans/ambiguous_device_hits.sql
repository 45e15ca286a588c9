-- needs: scan_sessions
WITH hits AS (SELECT visitor_id, visit_start, unnest(hits) AS h FROM scan_sessions)
SELECT visitor_id, visit_start, h.time_ms AS time_ms, h.event.label AS event_label,
       CAST(max(len(list_filter(h.custom_dimensions, lambda d: d.index = 1))) AS BIGINT) AS index1_count
FROM hits
WHERE contains(h.event.action, 'SUPERMERCADO') AND contains(h.event.category, 'LANDINGS')
  AND (contains(h.event.label, 'DEAL') OR contains(h.event.label, '_L1=')
       OR contains(h.event.label, '_L2=') OR contains(h.event.label, '_L3='))
  AND coalesce(h.app.name NOT IN ('Shop iOS', 'Shop Android'), true)
  AND len(list_filter(h.custom_dimensions, lambda d: d.index = 1)) >= 2
GROUP BY ALL
