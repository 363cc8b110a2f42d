SELECT DISTINCT CAST(year(date_taken) AS INTEGER) AS year FROM posts WHERE date_taken IS NOT NULL ORDER BY year
