SELECT latitude, longitude,
  CASE WHEN media = 'photo' THEN 'Photo #' ELSE 'Video #' END || CAST(rank AS VARCHAR) AS label,
  CASE WHEN media = 'photo' THEN 'red' ELSE 'blue' END AS color,
  CASE WHEN media = 'photo' THEN 'photo' ELSE 'video' END || ' by ' || coalesce(regexp_replace(owner, '[^\p{L}\p{N}]', '', 'g'), 'None')
    || ' views: ' || coalesce(CAST(views AS VARCHAR), 'None') AS caption
FROM (
SELECT media, CAST(row_number() OVER (PARTITION BY media ORDER BY views DESC NULLS LAST, post_id ASC NULLS LAST, last_update DESC NULLS LAST) AS INTEGER) AS rank,
  post_id, owner, views, latitude, longitude
FROM posts WHERE media IN ('photo', 'video')
QUALIFY rank <= 10
)
