SELECT CAST(m.month AS INTEGER) AS month, strftime(make_date(2000, CAST(m.month AS INTEGER), 1), '%B') AS month_name,
  CAST(coalesce(s.n_posts, 0) AS BIGINT) AS n_posts, coalesce(s.mean_views, 0.0) AS mean_views
FROM range(1, 13) m(month)
LEFT JOIN (
  SELECT month(date_taken) AS month, count(*) AS n_posts, avg(views) AS mean_views
  FROM posts WHERE date_taken >= TIMESTAMP '2019-01-01 00:00:00' AND date_taken < TIMESTAMP '2020-01-01 00:00:00'
  GROUP BY 1
) s ON s.month = m.month
ORDER BY month
