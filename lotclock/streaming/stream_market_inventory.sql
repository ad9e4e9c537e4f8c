SELECT
    feed_date, dma_code,
    count(*) FILTER (days_late <= 3) AS n_records,
    count(DISTINCT vehicle_id) FILTER (days_late <= 3) AS n_vehicles,
    avg(price) FILTER (days_late <= 3 AND price > 0) AS mean_price,
    avg(days) FILTER (days_late <= 3 AND days >= 0) AS mean_days,
    count(*) FILTER (days_late > 3) AS n_too_late
FROM daily_records
GROUP BY ALL
