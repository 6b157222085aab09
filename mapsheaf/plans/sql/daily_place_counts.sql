WITH dated AS (
    SELECT DISTINCT place_id,
           sheet_id,
           make_timestamp(epoch_us(surveyed_at))::DATE AS survey_day,
           epoch_us(received_at) - epoch_us(surveyed_at) > 86400000000 AS is_late,
           CASE WHEN len(__geometry__.point) IN (2, 3)
                 AND len(list_filter(__geometry__.point, lambda value: isfinite(value))) = len(__geometry__.point)
                THEN __geometry__.point END AS point
    FROM places
    WHERE surveyed_at IS NOT NULL
)
SELECT sheet_id,
       survey_day,
       count(*) AS n_places,
       count(*) FILTER (is_late) AS n_late,
       min(point[1]) AS x_min,
       min(point[2]) AS y_min,
       max(point[1]) AS x_max,
       max(point[2]) AS y_max
FROM dated
GROUP BY sheet_id, survey_day
