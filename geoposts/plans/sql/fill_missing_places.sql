SELECT p.post_id, p.latitude, p.longitude, near.place_id, near.km AS distance_km
FROM (SELECT post_id, latitude, longitude FROM posts
      WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND coalesce(place_id, '') = '') p
LEFT JOIN (
  SELECT latitude, longitude, first(place_id ORDER BY round(km * 1e6), place_id, km) AS place_id,
    first(km ORDER BY round(km * 1e6), place_id, km) AS km
  FROM (
    SELECT m.latitude, m.longitude, k.place_id,
      2 * 6371 * asin(sqrt(sin(radians(k.latitude - m.latitude) / 2) ** 2
        + cos(radians(m.latitude)) * cos(radians(k.latitude)) * sin(radians(k.longitude - m.longitude) / 2) ** 2)) AS km
    FROM (SELECT DISTINCT latitude, longitude FROM posts WHERE coalesce(place_id, '') = '') m,
      (SELECT latitude, longitude, first(place_id ORDER BY n DESC, place_id) AS place_id
       FROM (SELECT latitude, longitude, place_id, count(*) AS n FROM posts
             WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND place_id <> '' GROUP BY ALL)
       GROUP BY latitude, longitude) k
  )
  WHERE round(km * 1e6) <= 1e6
  GROUP BY latitude, longitude
) near ON near.latitude = p.latitude AND near.longitude = p.longitude
