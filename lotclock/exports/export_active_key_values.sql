SELECT
    '"veh::' || vehicle_id || '"' AS doc_key,
    to_json({
        'prediction': list({
            'vehicle_id': vehicle_id,
            'predicted_days': predicted_days::VARCHAR,
            'predicted_date': (DATE '2017-06-12' + predicted_days)::VARCHAR
        } ORDER BY predicted_days)
    })::VARCHAR AS doc_json
FROM scored
WHERE source = 'active' AND complete AND model_name = 'forest'
    AND NOT regexp_matches(vehicle_id, '[\t\n\r]')
GROUP BY vehicle_id
