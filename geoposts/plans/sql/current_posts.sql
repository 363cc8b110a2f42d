SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY last_update DESC NULLS LAST, views DESC NULLS LAST) AS rn
  FROM posts WHERE post_id IS NOT NULL
) WHERE rn = 1
