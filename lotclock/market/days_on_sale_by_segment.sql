SELECT
    (3 - bit_count(grouping(dma_code, make_id, model_year)))::INT AS level_no,
    coalesce(dma_code, 'ALL') AS dma_code, coalesce(make_id, 'ALL') AS make_id,
    coalesce(model_year, 'ALL') AS model_year,
    count(*) AS n_sold, count(DISTINCT vehicle_id) AS n_vehicles,
    avg(days) AS mean_days, median(days) AS median_days
FROM sales
GROUP BY ROLLUP (dma_code, make_id, model_year)
HAVING count(*) > 0
