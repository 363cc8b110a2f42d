-- Owners who posted in each month of each year, and those who posted for the first time.
SELECT CAST(years.year AS INTEGER) AS year, CAST(m.month AS INTEGER) AS month,
       count(DISTINCT d.owner) AS n_owners,
       count(DISTINCT CASE WHEN date_trunc('month', f.first_posted) = date_trunc('month', d.date_posted) THEN d.owner END) AS n_new_owners
FROM (SELECT DISTINCT year(date_posted) AS year FROM posts WHERE owner IS NOT NULL AND date_posted IS NOT NULL) AS years
CROSS JOIN range(1, 13) AS m(month)
LEFT JOIN (SELECT owner, date_posted FROM posts WHERE owner IS NOT NULL AND date_posted IS NOT NULL) AS d
    ON year(d.date_posted) = years.year AND month(d.date_posted) = m.month
LEFT JOIN (SELECT owner, min(date_posted) AS first_posted FROM posts WHERE owner IS NOT NULL GROUP BY owner) AS f
    ON f.owner = d.owner
GROUP BY ALL
