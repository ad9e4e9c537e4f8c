WITH jobs (job_input, source_name, checks_year, checks_measures) AS (
    VALUES
        ('backtest_history', 'history', false, false),
        ('gbt_history', 'history', true, false),
        ('forest_history', 'history', true, true),
        ('daily', 'daily', false, false),
        ('gbt_active', 'active', true, false),
        ('forest_active', 'active', true, true)
),
outcomes AS (
    SELECT job_input, CASE
        WHEN source_name <> 'active' AND NOT coalesce(days BETWEEN 1 AND 180, false) THEN 'days'
        WHEN source_name = 'active' AND (
            vehicle_id || dma_code || make_id || make_model_id || model_year || trim_id IS NULL
            OR mileage + price + photo_count + total_vehicles IS NULL
        ) THEN 'null'
        WHEN make_id NOT IN (FROM makes) THEN 'make'
        WHEN checks_year AND model_year NOT IN (FROM years) THEN 'year'
        WHEN checks_measures AND mileage + price + photo_count + vdp_views IS NULL THEN 'measure'
        ELSE 'kept'
    END AS outcome
    FROM jobs JOIN (
        SELECT feed_name AS source_name, * FROM records
        UNION ALL BY NAME SELECT 'active' AS source_name, * FROM active_listings
    ) USING (source_name)
)
SELECT
    job_input, count(outcome) AS n_rows,
    count(*) FILTER (outcome = 'days') AS n_bad_days,
    count(*) FILTER (outcome = 'null') AS n_null_field,
    count(*) FILTER (outcome = 'make') AS n_unlisted_make,
    count(*) FILTER (outcome = 'year') AS n_unlisted_year,
    count(*) FILTER (outcome = 'measure') AS n_missing_measure,
    count(*) FILTER (outcome = 'kept') AS n_kept
FROM jobs LEFT JOIN outcomes USING (job_input)
GROUP BY ALL
