SELECT CAST(row_number() OVER (ORDER BY total_views DESC NULLS LAST, owner ASC) AS INTEGER) AS owner_rank, owner, total_views
FROM (SELECT owner, CAST(sum(views) AS BIGINT) AS total_views FROM posts WHERE owner IS NOT NULL GROUP BY owner)
QUALIFY owner_rank <= 3
