WITH forecasts AS (
    SELECT model_name, run_date, vehicle_id, min(predicted_days) AS days
    FROM active_forecasts
    GROUP BY ALL
),
steps AS (
    SELECT *, lag(run_date) OVER (PARTITION BY model_name ORDER BY run_date) AS previous_run_date
    FROM (SELECT DISTINCT model_name, run_date FROM forecasts)
    QUALIFY previous_run_date IS NOT NULL
),
earlier AS (
    SELECT steps.*, vehicle_id, days AS old_days
    FROM steps
    JOIN forecasts
        ON forecasts.model_name = steps.model_name AND forecasts.run_date = previous_run_date
),
later AS (
    SELECT steps.*, vehicle_id, days AS new_days
    FROM steps JOIN forecasts USING (model_name, run_date)
)
SELECT
    model_name, run_date, vehicle_id, previous_run_date,
    CASE
        WHEN old_days IS NULL THEN 'added' WHEN new_days IS NULL THEN 'removed' ELSE 'changed'
    END AS change_kind,
    old_days, new_days
FROM earlier FULL JOIN later USING (model_name, run_date, previous_run_date, vehicle_id)
WHERE old_days IS DISTINCT FROM new_days
