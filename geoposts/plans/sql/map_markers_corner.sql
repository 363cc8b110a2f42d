SELECT latitude, longitude, CAST(NULL AS VARCHAR) AS label, 'red' AS color, CAST(NULL AS VARCHAR) AS caption FROM (
SELECT place_id, CAST(c.corner AS INTEGER) AS corner, c.latitude, c.longitude
FROM (SELECT * FROM (
  SELECT place_id,
    min(CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN latitude END) AS min_lat,
    max(CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN latitude END) AS max_lat,
    min(CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN longitude END) AS min_lon,
    max(CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN longitude END) AS max_lon
  FROM posts WHERE place_id IS NOT NULL GROUP BY place_id) ORDER BY place_id LIMIT 4) b,
LATERAL (VALUES (1, b.max_lat, b.max_lon), (2, b.max_lat, b.min_lon), (3, b.min_lat, b.min_lon), (4, b.min_lat, b.max_lon))
  AS c(corner, latitude, longitude)
)
