WITH sets AS (
    SELECT delivery_id,
           left(file_name, -4) AS stem,
           min(arrived_at) FILTER (file_name LIKE '%.dbf') AS dbf_at,
           min(arrived_at) FILTER (file_name LIKE '%.shp') AS shp_at,
           abs(epoch_us(dbf_at) - epoch_us(shp_at)) AS wait
    FROM delivery_files
    WHERE right(file_name, 4) IN ('.dbf', '.shp')
    GROUP BY delivery_id, stem
)
SELECT delivery_id,
       stem,
       CASE WHEN wait IS NULL THEN 'unfinished' ELSE 'late' END AS status,
       CASE WHEN dbf_at IS NULL OR dbf_at > shp_at THEN 'dbf' ELSE 'shp' END AS awaited,
       least(dbf_at, shp_at) AS first_at,
       wait // 1000000 AS wait_seconds
FROM sets
WHERE wait IS NULL OR wait > 86400000000
