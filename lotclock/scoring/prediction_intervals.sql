WITH forecasts AS (SELECT * FROM scored WHERE source = 'sales' AND model_name = 'gbt'),
ranges AS (
    SELECT
        dma_code, count(*) AS n,
        list(days - prediction ORDER BY days - prediction)[(count(*) + 9) // 10] AS low,
        list(days - prediction ORDER BY days - prediction)[(9 * count(*) + 9) // 10] AS high
    FROM forecasts
    WHERE side = 'train'
    GROUP BY ROLLUP (dma_code)
),
unclamped AS (
    SELECT
        line_id, if(own.n IS NULL, 'all', 'market') AS scope_name, days, prediction,
        prediction + coalesce(own.low, overall.low) AS low_end,
        prediction + coalesce(own.high, overall.high) AS high_end
    FROM forecasts
    LEFT JOIN ranges AS own ON own.dma_code = forecasts.dma_code AND own.n >= 50
    LEFT JOIN ranges AS overall ON overall.dma_code IS NULL
    WHERE side = 'test'
)
SELECT
    line_id, scope_name, days, prediction,
    if(low_end IS NULL, NULL, least(greatest(low_end, 1), 180)) AS low_days,
    if(high_end IS NULL, NULL, least(greatest(high_end, 1), 180)) AS high_days
FROM unclamped
