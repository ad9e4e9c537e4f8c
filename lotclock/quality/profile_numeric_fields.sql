WITH fields AS (
    SELECT *
    FROM unnest(['history', 'daily', 'active']) AS sources (source_name)
    JOIN unnest(['mileage', 'price', 'photo_count', 'vdp_views', 'total_vehicles', 'days'])
        WITH ORDINALITY AS names (field_name, place)
        ON source_name || ' ' || field_name NOT IN ('daily vdp_views', 'active days')
),
listings AS (
    SELECT feed_name AS source_name, numbers, texts FROM records
    UNION ALL
    SELECT
        'active', [mileage, price, photo_count, vdp_views, total_vehicles]::DOUBLE[] AS numbers,
        [coalesce(x::VARCHAR, '') FOR x IN numbers]
    FROM active_listings
)
SELECT
    source_name, field_name, count(texts) AS n_rows,
    count(*) FILTER (texts[place] = '') AS n_blank,
    count(*) FILTER (texts[place] <> '' AND numbers[place] IS NULL) AS n_malformed,
    count(*) FILTER (numbers[place] = 0) AS n_zero,
    count(*) FILTER (numbers[place] < 0) AS n_negative,
    min(numbers[place]) AS min_value, max(numbers[place]) AS max_value,
    avg(numbers[place]) AS mean_value
FROM fields LEFT JOIN listings USING (source_name)
GROUP BY ALL
