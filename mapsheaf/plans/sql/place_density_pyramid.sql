WITH usable AS (
    SELECT DISTINCT place_id, category, rating, __geometry__.point[1] AS x, __geometry__.point[2] AS y
    FROM places
    WHERE len(__geometry__.point) IN (2, 3)
      AND len(list_filter(__geometry__.point, lambda value: isfinite(value))) = len(__geometry__.point)
), placed AS (
    SELECT *,
           floor(x * 2 ** zoom_level / 32)::BIGINT AS grid_x,
           floor(y * 2 ** zoom_level / 32)::BIGINT AS grid_y
    FROM (SELECT *, unnest(range(8))::INTEGER AS zoom_level FROM usable)
), counted AS (
    SELECT *, count(category) OVER (PARTITION BY zoom_level, grid_x, grid_y, category) AS n_alike
    FROM placed
)
SELECT zoom_level,
       grid_x,
       grid_y,
       count(*) AS n_places,
       avg(rating) AS mean_rating,
       first(category ORDER BY n_alike DESC, category) AS top_category
FROM counted
GROUP BY zoom_level, grid_x, grid_y
