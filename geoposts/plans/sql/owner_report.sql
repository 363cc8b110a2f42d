SELECT r.owner_label, r.owner, r.n_posts, r.mean_views, r.last_post, t.tags, t.n_uses FROM (
SELECT 'U' || CAST(row_number() OVER (ORDER BY last_post DESC NULLS LAST, owner ASC) AS VARCHAR) AS owner_label,
  owner, n_posts, mean_views, last_post
FROM (SELECT owner, CAST(count(*) AS BIGINT) AS n_posts, avg(views) AS mean_views, max(date_posted) AS last_post
      FROM posts WHERE owner IS NOT NULL GROUP BY owner)
ORDER BY last_post DESC NULLS LAST, owner ASC
LIMIT 20
) r JOIN (
SELECT owner, tags, n_uses FROM (
  SELECT owner, tags, CAST(count(*) AS BIGINT) AS n_uses FROM posts WHERE owner IS NOT NULL GROUP BY owner, tags
)
QUALIFY row_number() OVER (PARTITION BY owner ORDER BY n_uses DESC, tags ASC) = 1
) t ON r.owner = t.owner
ORDER BY r.last_post DESC NULLS LAST, r.owner ASC
