SELECT latitude, longitude, CAST(stop AS VARCHAR) AS label,
  ['red', 'orange', 'yellow', 'green', 'blue', 'purple', 'brown', 'pink', 'white', 'gray', 'lime', 'bisque', 'gold', 'azure', 'indigo', 'navy', 'aquamarine', 'palegreen', 'wheat', 'olive'][((owner_rank - 1) % 20) + 1] AS color,
  'Post by ' || coalesce(regexp_replace(owner, '[^\p{L}\p{N}]', '', 'g'), 'None') || ' '
    || coalesce(strftime(date_taken, '%Y-%m-%d %H:%M:%S'), 'None') || ' views: ' || coalesce(CAST(views AS VARCHAR), 'None') AS caption
FROM (
WITH ranked_owners AS (
  SELECT CAST(row_number() OVER (ORDER BY total_views DESC NULLS LAST, owner ASC) AS INTEGER) AS owner_rank, owner
  FROM (SELECT owner, CAST(sum(views) AS BIGINT) AS total_views FROM posts WHERE owner IS NOT NULL GROUP BY owner)
  QUALIFY owner_rank <= 3
),
located AS (
  SELECT o.owner_rank, p.owner, p.post_id, p.date_taken, p.views, p.latitude, p.longitude
  FROM posts p JOIN ranked_owners o ON p.owner = o.owner
  WHERE p.latitude IS NOT NULL AND p.longitude IS NOT NULL
),
distinct_stops AS (
  SELECT * FROM located
  QUALIFY row_number() OVER (PARTITION BY owner, latitude, longitude
                             ORDER BY date_taken DESC NULLS LAST, post_id ASC NULLS LAST, views DESC NULLS LAST) = 1
),
recent AS (
  SELECT *, row_number() OVER (PARTITION BY owner ORDER BY date_taken DESC NULLS LAST, post_id ASC NULLS LAST) AS r
  FROM distinct_stops
  QUALIFY r <= 10
)
SELECT owner_rank, owner, CAST(count(*) OVER (PARTITION BY owner) - r + 1 AS INTEGER) AS stop,
  post_id, date_taken, views, latitude, longitude
FROM recent
)
