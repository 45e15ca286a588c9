-- needs: all_landing_hits
SELECT device, CAST(count(*) AS BIGINT) AS hits FROM all_landing_hits WHERE app IS NULL GROUP BY device
