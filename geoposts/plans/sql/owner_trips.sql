SELECT owner, CAST(trip AS INTEGER) AS trip, min(date_taken) AS started, max(date_taken) AS ended, count(*) AS n_posts,
  count(DISTINCT (latitude, longitude)) AS n_locations, sum(CASE WHEN starts THEN 0 ELSE km END) AS distance_km
FROM (
  SELECT *, sum(CAST(starts AS INTEGER)) OVER (
    PARTITION BY owner ORDER BY date_taken, post_id NULLS FIRST, latitude, longitude ROWS UNBOUNDED PRECEDING) AS trip
  FROM (
    SELECT *, coalesce(date_taken > before_taken + INTERVAL 72 HOUR, true) AS starts,
      2 * 6371 * asin(sqrt(sin(radians(latitude - before_lat) / 2) ** 2
        + cos(radians(before_lat)) * cos(radians(latitude)) * sin(radians(longitude - before_lon) / 2) ** 2)) AS km
    FROM (
      SELECT owner, date_taken, post_id, latitude, longitude,
        lag(date_taken) OVER owned AS before_taken, lag(latitude) OVER owned AS before_lat, lag(longitude) OVER owned AS before_lon
      FROM posts
      WHERE owner IS NOT NULL AND date_taken IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
      WINDOW owned AS (PARTITION BY owner ORDER BY date_taken, post_id NULLS FIRST, latitude, longitude)
    )
  )
)
GROUP BY owner, trip
