SELECT tag_a, tag_b, n_posts, n_posts * (SELECT count(*) FROM posts) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM (
  SELECT x.tag AS tag_a, y.tag AS tag_b, count(*) AS n_posts
  FROM (SELECT row, unnest(tags) AS tag FROM (SELECT row_number() OVER () AS row, list_distinct(tags) AS tags FROM posts)) x
  JOIN (SELECT row, unnest(tags) AS tag FROM (SELECT row_number() OVER () AS row, list_distinct(tags) AS tags FROM posts)) y
    ON x.row = y.row AND x.tag < y.tag
  GROUP BY ALL
)
JOIN (SELECT tag, count(*) AS n FROM (SELECT unnest(list_distinct(tags)) AS tag FROM posts) GROUP BY tag) a ON a.tag = tag_a
JOIN (SELECT tag, count(*) AS n FROM (SELECT unnest(list_distinct(tags)) AS tag FROM posts) GROUP BY tag) b ON b.tag = tag_b
