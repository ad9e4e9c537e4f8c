SELECT
    run_date, model_name, split, count(*) AS n_scores, count(*) - count(scored_id) AS n_failed,
    count(DISTINCT vehicle_id) AS n_vehicles,
    count(DISTINCT vehicle_id) - count(DISTINCT scored_id) AS n_lost,
    count(DISTINCT scored_id) AS n_documents, count(scored_id) AS n_entries
FROM (
    SELECT *, if(prediction BETWEEN -10000 AND 10000, vehicle_id, NULL) AS scored_id
    FROM score_log
    WHERE split IN ('test', 'active')
)
GROUP BY ALL
