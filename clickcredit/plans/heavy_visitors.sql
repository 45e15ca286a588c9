-- needs: landing_touches
SELECT site, rank, visitor_id, touches FROM (
    SELECT site, visitor_id, CAST(count(*) AS BIGINT) AS touches,
           CAST(row_number() OVER (PARTITION BY site ORDER BY count(*) DESC, visitor_id ASC) AS BIGINT) AS rank
    FROM landing_touches GROUP BY site, visitor_id
) WHERE rank <= 20
