SELECT 'U' || CAST(row_number() OVER (ORDER BY last_post DESC NULLS LAST, owner ASC) AS VARCHAR) AS owner_label,
  owner, n_posts, mean_views, last_post
FROM (SELECT owner, CAST(count(*) AS BIGINT) AS n_posts, avg(views) AS mean_views, max(date_posted) AS last_post
      FROM posts WHERE owner IS NOT NULL GROUP BY owner)
ORDER BY last_post DESC NULLS LAST, owner ASC
LIMIT 20
