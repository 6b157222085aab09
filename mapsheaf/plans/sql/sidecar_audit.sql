WITH files AS (
    SELECT regexp_replace(file_path, '\.[^/]*$', '') AS base,
           regexp_extract(file_path, '\.[^/]*$') AS ending,
           regexp_extract(file_path, '[^/]*$') AS name,
           file_bytes
    FROM archive_files
), originals AS (
    SELECT base, min(base) OVER (PARTITION BY name, file_bytes) AS original
    FROM files
    WHERE ending = '.dbf'
)
SELECT base,
       bool_or(ending = '.dbf') AS has_dbf,
       bool_or(ending = '.shp') AS has_shp,
       bool_or(ending = '.shx') AS has_shx,
       bool_or(ending = '.prj') AS has_prj,
       bool_or(ending = '.cpg') AS has_cpg,
       count(*) FILTER (ending NOT IN ('.dbf', '.shp', '.shx', '.prj', '.cpg')) AS n_other,
       sum(octet_length(file_bytes))::BIGINT AS total_bytes,
       CASE WHEN NOT has_dbf THEN 'unread'
            WHEN NOT has_shp THEN 'attributes_only'
            WHEN NOT has_shx THEN 'no_index'
            ELSE 'complete' END AS verdict,
       nullif(original, base) AS copy_of
FROM files LEFT JOIN originals USING (base)
GROUP BY base, original
