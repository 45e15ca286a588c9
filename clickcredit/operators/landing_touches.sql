-- needs: scan_sessions
WITH hits AS (
    SELECT date, site, visitor_id, visit_start, unnest(hits) AS h FROM scan_sessions
), landing AS (
    SELECT *, h.event.label AS label,
           (list_filter(h.custom_dimensions, lambda d: d.index = 1))[1].value AS device
    FROM hits
    WHERE contains(h.event.action, 'SUPERMERCADO')
      AND contains(h.event.category, 'LANDINGS')
      AND (contains(h.event.label, 'DEAL') OR contains(h.event.label, '_L1=')
           OR contains(h.event.label, '_L2=') OR contains(h.event.label, '_L3='))
)
SELECT DISTINCT
       date AS session_date,
       CASE site
           WHEN 'MLA' THEN timezone('America/Argentina/Buenos_Aires', timezone('UTC', epoch_ms(visit_start * 1000 + h.time_ms)))
           WHEN 'MLB' THEN timezone('America/Sao_Paulo', timezone('UTC', epoch_ms(visit_start * 1000 + h.time_ms)))
           WHEN 'MLM' THEN timezone('America/Mexico_City', timezone('UTC', epoch_ms(visit_start * 1000 + h.time_ms)))
           WHEN 'MCO' THEN timezone('America/Bogota', timezone('UTC', epoch_ms(visit_start * 1000 + h.time_ms)))
       END AS touch_time,
       site,
       visitor_id,
       visitor_id || CAST(visit_start AS VARCHAR) AS session_id,
       label AS event_label,
       CASE
           WHEN h.app.name = 'Shop iOS' THEN 'iOS'
           WHEN h.app.name = 'Shop Android' THEN 'Android'
           WHEN device IN ('desktop', 'tablet', 'UNKNOWN', 'forced_desktop') THEN 'Web Desktop'
           WHEN device = 'mobile' THEN 'Web Mobile'
       END AS platform,
       CASE
           WHEN label LIKE '%L_=%' THEN substr(label, instr(label, '=') + 1)
           WHEN label LIKE '%DEAL%=%' THEN substr(label, instr(label, '=') + 4)
       END AS target_id,
       CASE
           WHEN label LIKE '%L_=%' THEN 'L' || substr(label, greatest(instr(label, '=') - 1, 1), 1)
           WHEN label LIKE '%DEAL%=%' THEN 'DEAL'
       END AS target_type
FROM landing
