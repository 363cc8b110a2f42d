SELECT media, CAST(row_number() OVER (PARTITION BY media ORDER BY views DESC NULLS LAST, post_id ASC NULLS LAST, last_update DESC NULLS LAST) AS INTEGER) AS rank,
  post_id, owner, views, latitude, longitude
FROM posts WHERE media IN ('photo', 'video')
QUALIFY rank <= 10
