WITH used AS (
  SELECT owner, place_id, latitude, longitude, date_taken FROM posts
  WHERE owner IS NOT NULL AND date_taken IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
),
points AS (
  SELECT owner, latitude, longitude, min(date_taken) AS first_taken, max(date_taken) AS last_taken FROM used GROUP BY ALL
),
homes AS (
  SELECT a.owner, a.latitude, a.longitude,
    max(b.last_taken) - min(b.first_taken) >= INTERVAL 30 DAYS AS is_local
  FROM points a JOIN points b ON a.owner = b.owner
    AND round(2 * 6371000 * asin(least(1, sqrt(
      sin(radians(b.latitude - a.latitude) / 2) ** 2
      + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2)))) <= 50000
  GROUP BY a.owner, a.latitude, a.longitude
),
marked AS (
  SELECT u.place_id, u.owner, h.is_local,
    NOT h.is_local AND u.owner IN (SELECT owner FROM homes WHERE is_local) AS is_visit
  FROM used u JOIN homes h ON h.owner = u.owner AND h.latitude = u.latitude AND h.longitude = u.longitude
)
SELECT place_id, count(*) AS n_posts, count(*) FILTER (is_local) AS n_local_posts, count(*) FILTER (is_visit) AS n_visits,
  count(DISTINCT owner) FILTER (is_local) AS n_locals, count(DISTINCT owner) FILTER (is_visit) AS n_visitors
FROM marked WHERE place_id IS NOT NULL GROUP BY place_id
