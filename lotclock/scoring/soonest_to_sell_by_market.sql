SELECT
    dma_code,
    (row_number() OVER (PARTITION BY dma_code ORDER BY predicted_days, vehicle_id))::INT AS rank_no,
    vehicle_id, predicted_days, DATE '2017-06-12' + predicted_days AS predicted_date
FROM (
    SELECT dma_code, vehicle_id, min(predicted_days) AS predicted_days
    FROM scored
    WHERE source = 'active' AND complete AND model_name = 'forest'
        AND snapshot_date = (SELECT max(snapshot_date) FROM active_listings)
    GROUP BY ALL
)
QUALIFY rank_no <= 10
