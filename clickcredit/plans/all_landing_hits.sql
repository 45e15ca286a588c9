WITH hits AS (SELECT visitor_id, visit_start, unnest(hits) AS h FROM web_sessions)
SELECT visitor_id, visit_start, h.time_ms AS time_ms, h.event.label AS label, h.app AS app, h.custom_dimensions AS dims,
       len(list_filter(h.custom_dimensions, lambda d: d.index = 1)) AS device_count,
       (list_filter(h.custom_dimensions, lambda d: d.index = 1))[1].value AS device
FROM hits
WHERE contains(h.event.action, 'SUPERMERCADO') AND contains(h.event.category, 'LANDINGS')
  AND (contains(h.event.label, 'DEAL') OR contains(h.event.label, '_L1=')
       OR contains(h.event.label, '_L2=') OR contains(h.event.label, '_L3='))
