WITH dated AS (
  SELECT year(date_taken) * 12 + month(date_taken) - 1 AS m, post_id, tags
  FROM posts WHERE post_id IS NOT NULL AND date_taken IS NOT NULL
),
totals AS (SELECT m, count(DISTINCT post_id) AS n FROM dated GROUP BY m),
uses AS (
  SELECT m, tag, count(DISTINCT post_id) AS n
  FROM (SELECT m, post_id, unnest(tags) AS tag FROM dated) WHERE tag IS NOT NULL GROUP BY ALL
),
counted AS (
  SELECT u.m, u.tag, CAST(u.n AS DOUBLE) AS a, CAST(t.n AS DOUBLE) AS na,
    coalesce((SELECT sum(v.n) FROM uses v WHERE v.tag = u.tag AND v.m BETWEEN u.m - 12 AND u.m - 1), 0)::DOUBLE AS b,
    (SELECT sum(v.n) FROM totals v WHERE v.m BETWEEN u.m - 12 AND u.m - 1)::DOUBLE AS nb
  FROM uses u JOIN totals t ON t.m = u.m
),
scored AS (
  SELECT *, round(2 * (
      a * ln(a / (na * (a + b) / (na + nb)))
      + CASE WHEN na > a THEN (na - a) * ln((na - a) / (na * (na + nb - a - b) / (na + nb))) ELSE 0 END
      + CASE WHEN b > 0 THEN b * ln(b / (nb * (a + b) / (na + nb))) ELSE 0 END
      + CASE WHEN nb > b THEN (nb - b) * ln((nb - b) / (nb * (na + nb - a - b) / (na + nb))) ELSE 0 END), 6) AS score
  FROM counted WHERE nb > 0 AND a / na > b / nb
)
SELECT CAST(m // 12 AS INTEGER) AS year, CAST(m % 12 + 1 AS INTEGER) AS month,
  row_number() OVER (PARTITION BY m ORDER BY score DESC, tag) AS rank, tag,
  CAST(a AS BIGINT) AS n_posts, CAST(b AS BIGINT) AS n_before, score
FROM scored
QUALIFY rank <= 20
