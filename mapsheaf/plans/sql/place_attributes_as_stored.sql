SELECT place_id AS PLACE_ID,
       trim(left(regexp_replace(coalesce(place_name, ''), '[^\x00-\xff]', '?', 'g'), 254), ' ' || chr(0)) AS NAME,
       trim(left(regexp_replace(coalesce(category, ''), '[^\x00-\xff]', '?', 'g'), 254), ' ' || chr(0)) AS CATEGORY,
       CASE WHEN isfinite(rating) THEN rating END AS RATING,
       is_open::VARCHAR AS IS_OPEN,
       CASE WHEN year(opened_on) BETWEEN 1 AND 9999 THEN opened_on::VARCHAR END AS OPENED
FROM places
