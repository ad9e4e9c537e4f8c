SELECT
    run_date, model_name, '"veh::' || vehicle_id || '"' AS doc_key,
    to_json({
        'prediction': list({
            'vehicle_id': vehicle_id,
            'days_infer': days::VARCHAR,
            'predicted_days': predicted_days::VARCHAR,
            'predicted_date': predicted_date::VARCHAR
        } ORDER BY days, predicted_days)
    })::VARCHAR AS doc_json
FROM holdout_scores
WHERE NOT regexp_matches(vehicle_id, '[\t\n\r]')
GROUP BY run_date, model_name, vehicle_id
