-- needs: all_landing_hits
SELECT DISTINCT label AS event_label,
       CASE WHEN label LIKE '%L_=%' THEN substr(label, instr(label, '=') + 1)
            WHEN label LIKE '%DEAL%=%' THEN substr(label, instr(label, '=') + 4) END AS target_id
FROM all_landing_hits WHERE label IS NOT NULL
