SELECT
    vehicle_id, min(snapshot_date) OVER vehicle AS first_seen, snapshot_date AS last_seen,
    count(DISTINCT snapshot_date) OVER vehicle AS n_snapshots, price, mileage, dma_code,
    snapshot_date = (SELECT max(snapshot_date) FROM active_listings) AS on_sale
FROM active_listings
WHERE vehicle_id IS NOT NULL
WINDOW vehicle AS (PARTITION BY vehicle_id)
QUALIFY row_number() OVER (
    vehicle ORDER BY snapshot_date DESC, price NULLS LAST, mileage NULLS LAST, dma_code NULLS LAST
) = 1
