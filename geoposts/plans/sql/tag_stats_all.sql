WITH lists AS (
  SELECT tags, count(*) AS n, avg(views) AS m FROM posts GROUP BY tags
),
entries AS (
  SELECT unnest(tags) AS tag, n, m FROM lists
)
SELECT tag, CAST(sum(n) AS BIGINT) AS n_uses, avg(m) AS mean_views,
  sum(n * m) / sum(CASE WHEN m IS NOT NULL THEN n END) AS mean_views_per_post
FROM entries WHERE tag IS NOT NULL
GROUP BY tag
HAVING sum(n) > 0
ORDER BY n_uses DESC NULLS LAST, tag ASC

