-- needs: attribution_detail
SELECT event_label, platform, site, session_date AS event_date,
       CAST(count(DISTINCT session_id) AS BIGINT) AS total_sessions,
       CAST(count(DISTINCT CASE WHEN within_24h THEN transaction_id END) AS BIGINT) AS transactions_24h,
       CAST(count(DISTINCT CASE WHEN within_24h THEN buyer_id END) AS BIGINT) AS buyers_24h,
       CAST(count(DISTINCT CASE WHEN within_24h THEN item_key END) AS BIGINT) AS items_24h,
       CAST(round(sum(CASE WHEN within_24h THEN gmv ELSE 0 END), 2) AS DECIMAL(38, 2)) AS gmv_24h,
       CAST(count(DISTINCT CASE WHEN within_48h THEN transaction_id END) AS BIGINT) AS transactions_48h,
       CAST(count(DISTINCT CASE WHEN within_48h THEN buyer_id END) AS BIGINT) AS buyers_48h,
       CAST(count(DISTINCT CASE WHEN within_48h THEN item_key END) AS BIGINT) AS items_48h,
       CAST(round(sum(CASE WHEN within_48h THEN gmv ELSE 0 END), 2) AS DECIMAL(38, 2)) AS gmv_48h,
       CAST(count(DISTINCT CASE WHEN within_72h THEN transaction_id END) AS BIGINT) AS transactions_72h,
       CAST(count(DISTINCT CASE WHEN within_72h THEN buyer_id END) AS BIGINT) AS buyers_72h,
       CAST(count(DISTINCT CASE WHEN within_72h THEN item_key END) AS BIGINT) AS items_72h,
       CAST(round(sum(CASE WHEN within_72h THEN gmv ELSE 0 END), 2) AS DECIMAL(38, 2)) AS gmv_72h,
       CAST(count(DISTINCT CASE WHEN within_168h THEN transaction_id END) AS BIGINT) AS transactions_168h,
       CAST(count(DISTINCT CASE WHEN within_168h THEN buyer_id END) AS BIGINT) AS buyers_168h,
       CAST(count(DISTINCT CASE WHEN within_168h THEN item_key END) AS BIGINT) AS items_168h,
       CAST(round(sum(CASE WHEN within_168h THEN gmv ELSE 0 END), 2) AS DECIMAL(38, 2)) AS gmv_168h
FROM attribution_detail
GROUP BY event_label, platform, site, session_date
