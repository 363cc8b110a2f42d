SELECT CAST(y.year AS INTEGER) AS year, CAST(m.month AS INTEGER) AS month,
  strftime(make_date(2000, CAST(m.month AS INTEGER), 1), '%B') AS month_name,
  CAST(coalesce(s.n_posts, 0) AS BIGINT) AS n_posts, coalesce(s.mean_views, 0.0) AS mean_views
FROM (SELECT DISTINCT year(date_taken) AS year FROM posts WHERE date_taken IS NOT NULL) y
CROSS JOIN range(1, 13) m(month)
LEFT JOIN (
  SELECT year(date_taken) AS year, month(date_taken) AS month, count(*) AS n_posts, avg(views) AS mean_views
  FROM posts WHERE date_taken IS NOT NULL GROUP BY 1, 2
) s ON s.year = y.year AND s.month = m.month
ORDER BY year, month
