SELECT DISTINCT revenue_micros,
       CAST(round(CAST(revenue_micros AS DECIMAL(25, 0)) * CAST(0.000001 AS DECIMAL(7, 6)), 2) AS DECIMAL(38, 2)) AS revenue
FROM tracked_purchases WHERE revenue_micros IS NOT NULL
