SELECT
    model_name, vehicle_id, score_id, run_date, min(run_date) OVER vehicle AS first_run_date,
    predicted_days, predicted_date
FROM active_forecasts
WINDOW vehicle AS (PARTITION BY model_name, vehicle_id)
QUALIFY row_number() OVER (vehicle ORDER BY run_date DESC, score_id DESC) = 1
