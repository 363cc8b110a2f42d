SELECT
  CAST(count(*) AS BIGINT) AS n_posts,
  CAST(20 AS INTEGER) AS n_columns,
  CAST(count(DISTINCT place_id) + max(CASE WHEN place_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_places,
  CAST(count(DISTINCT owner) + max(CASE WHEN owner IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_owners,
  CAST(count(*) FILTER (WHERE media = 'photo') AS BIGINT) AS n_photos,
  CAST(count(*) FILTER (WHERE media = 'video') AS BIGINT) AS n_videos
FROM posts
