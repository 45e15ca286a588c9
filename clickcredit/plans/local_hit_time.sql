WITH hits AS (SELECT site, visit_start, unnest(hits).time_ms AS time_ms FROM web_sessions)
SELECT DISTINCT site, visit_start, time_ms,
       CASE site
           WHEN 'MLA' THEN timezone('America/Argentina/Buenos_Aires', timezone('UTC', epoch_ms(visit_start * 1000 + time_ms)))
           WHEN 'MLB' THEN timezone('America/Sao_Paulo', timezone('UTC', epoch_ms(visit_start * 1000 + time_ms)))
           WHEN 'MLM' THEN timezone('America/Mexico_City', timezone('UTC', epoch_ms(visit_start * 1000 + time_ms)))
           WHEN 'MCO' THEN timezone('America/Bogota', timezone('UTC', epoch_ms(visit_start * 1000 + time_ms)))
       END AS touch_time
FROM hits
