-- needs: attribution_detail
SELECT event_label, site,
       CAST(count(DISTINCT session_id) AS BIGINT) AS total_sessions,
       CAST(count(DISTINCT CASE WHEN within_24h THEN transaction_id END) AS BIGINT) AS transactions_24h,
       CAST(count(DISTINCT CASE WHEN within_48h THEN transaction_id END) AS BIGINT) AS transactions_48h,
       CAST(count(DISTINCT CASE WHEN within_72h THEN transaction_id END) AS BIGINT) AS transactions_72h,
       CAST(count(DISTINCT CASE WHEN within_168h THEN transaction_id END) AS BIGINT) AS transactions_168h,
       count(DISTINCT CASE WHEN within_24h THEN transaction_id END) / count(DISTINCT session_id) AS conversion_24h,
       count(DISTINCT CASE WHEN within_48h THEN transaction_id END) / count(DISTINCT session_id) AS conversion_48h,
       count(DISTINCT CASE WHEN within_72h THEN transaction_id END) / count(DISTINCT session_id) AS conversion_72h,
       count(DISTINCT CASE WHEN within_168h THEN transaction_id END) / count(DISTINCT session_id) AS conversion_168h
FROM attribution_detail
GROUP BY event_label, site
