WITH unlisted AS (
    SELECT source_name, field, code, count(*) AS n_rows, count(DISTINCT vehicle_id) AS n_vehicles
    FROM (
        SELECT feed_name AS source_name, vehicle_id, make_id, model_year FROM records
        UNION ALL SELECT 'active', vehicle_id, make_id, model_year FROM active_listings
    )
    UNPIVOT (code FOR field IN (make_id, model_year))
    ANTI JOIN allowed_codes USING (field, code)
    GROUP BY ALL
)
SELECT
    source_name, unlisted.field AS field_name, unlisted.code, n_rows, n_vehicles,
    meant.code AS likely_code
FROM unlisted
LEFT JOIN allowed_codes AS meant
    ON meant.field = unlisted.field
    AND meant.code = regexp_replace(trim(unlisted.code, ' '), '[0o]$', 'O')
