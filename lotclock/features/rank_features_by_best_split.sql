WITH per_value AS (
    SELECT feature_name, category, NULL AS threshold, count(*) AS n, sum(days) AS total
    FROM train_sales
    UNPIVOT (category FOR feature_name IN (dma_code, make_id, make_model_id, model_year, trim_id))
    WHERE category <> ''
    GROUP BY feature_name, category
    UNION ALL
    SELECT feature_name, NULL, threshold, sum(count(*)) OVER up_to, sum(sum(days)) OVER up_to
    FROM train_sales
    UNPIVOT (threshold FOR feature_name IN (mileage, price, photo_count, vdp_views))
    GROUP BY feature_name, threshold
    WINDOW up_to AS (PARTITION BY feature_name ORDER BY threshold)
),
gains AS (
    SELECT
        feature_name, category, threshold,
        (total - n * mean_days) ** 2 / (n * (n_sales - n)) AS gain
    FROM per_value
    JOIN (SELECT count(*) AS n_sales, avg(days) AS mean_days FROM train_sales)
        ON n BETWEEN 3 AND n_sales - 3
    QUALIFY gain >= max(gain) OVER (PARTITION BY feature_name) * (1 - 1e-9)
)
SELECT
    feature_name, min(category) AS split_category, min(threshold) AS split_threshold,
    max(gain) AS gain
FROM unnest([
    'dma_code', 'make_id', 'make_model_id', 'model_year', 'trim_id',
    'mileage', 'price', 'photo_count', 'vdp_views'
]) AS features (feature_name)
LEFT JOIN gains USING (feature_name)
GROUP BY feature_name
