SELECT
    score_id, row_number() OVER (ORDER BY vehicle_id, score_id) AS sort_position,
    vehicle_id, predicted_days, predicted_date
FROM active_forecasts
