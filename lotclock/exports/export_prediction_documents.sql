SELECT
    run_date, model_name, vehicle_id, count(*) AS n_predictions,
    to_json({
        'vehicle_id': vehicle_id,
        'prediction': list({
            'vehicle_id': vehicle_id,
            'predicted_days': predicted_days::VARCHAR,
            'predicted_date': predicted_date::VARCHAR
        } ORDER BY predicted_days)
    })::VARCHAR AS document
FROM active_forecasts
GROUP BY run_date, model_name, vehicle_id
