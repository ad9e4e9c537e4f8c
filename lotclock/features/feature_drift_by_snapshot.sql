WITH compared AS (
    SELECT * FROM train_sales UNION ALL BY NAME SELECT * FROM eligible_active
),
measured AS (
    SELECT snapshot_date, feature_name, amount
    FROM compared UNPIVOT (amount FOR feature_name IN (mileage, price, photo_count))
),
deciles AS (
    SELECT feature_name, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS cuts
    FROM (
        SELECT feature_name, list(amount ORDER BY amount) AS sorted
        FROM measured
        WHERE snapshot_date IS NULL
        GROUP BY feature_name
    )
),
shares AS (
    SELECT *, count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date, feature_name) AS part
    FROM (
        SELECT snapshot_date, feature_name, bin
        FROM compared
        UNPIVOT (bin FOR feature_name IN (dma_code, make_id, make_model_id, model_year, trim_id))
        UNION ALL
        SELECT
            snapshot_date, feature_name,
            coalesce(len([cut FOR cut IN cuts IF cut < amount]), 0)::VARCHAR
        FROM measured LEFT JOIN deciles USING (feature_name)
    )
    GROUP BY snapshot_date, feature_name, bin
),
observed AS (SELECT * FROM shares WHERE snapshot_date IS NOT NULL),
expected AS (
    SELECT extracts.snapshot_date, feature_name, bin, part
    FROM shares
    JOIN (SELECT DISTINCT snapshot_date FROM observed) AS extracts ON shares.snapshot_date IS NULL
)
SELECT snapshot_date, feature_name, count(*) AS n_bins, sum((q - p) * ln(q / p)) AS drift_index
FROM (
    SELECT
        snapshot_date, feature_name,
        greatest(expected.part, 0.0001) AS p, greatest(observed.part, 0.0001) AS q
    FROM expected FULL JOIN observed USING (snapshot_date, feature_name, bin)
)
GROUP BY ALL
