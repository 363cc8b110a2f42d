SELECT place_id,
  min(CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN latitude END) AS min_lat,
  max(CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN latitude END) AS max_lat,
  min(CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN longitude END) AS min_lon,
  max(CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN longitude END) AS max_lon
FROM posts WHERE place_id IS NOT NULL
GROUP BY place_id
ORDER BY place_id
LIMIT 4
