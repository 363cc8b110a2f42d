SELECT owner, tags, n_uses FROM (
  SELECT owner, tags, CAST(count(*) AS BIGINT) AS n_uses FROM posts WHERE owner IS NOT NULL GROUP BY owner, tags
)
QUALIFY row_number() OVER (PARTITION BY owner ORDER BY n_uses DESC, tags ASC) = 1
