SELECT date, site, visitor_id, visit_start, CAST(generate_subscripts(hits, 1) - 1 AS BIGINT) AS hit_index,
       unnest(hits).time_ms AS time_ms, unnest(hits).event.category AS category,
       unnest(hits).event.action AS action, unnest(hits).event.label AS label, unnest(hits).app.name AS app_name
FROM web_sessions
