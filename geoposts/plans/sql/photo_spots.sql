WITH RECURSIVE placed AS (
  SELECT owner, tags,
    CAST(greatest(0, least(65535, floor((longitude + 180) / 360 * 65536))) AS INTEGER) AS x,
    CAST(greatest(0, least(65535, floor(
      (1 - asinh(tan(radians(greatest(-85.0511, least(85.0511, latitude))))) / pi()) / 2 * 65536))) AS INTEGER) AS y
  FROM posts WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
tiles AS (SELECT x, y, count(*) AS n_posts, count(DISTINCT owner) AS n_owners FROM placed GROUP BY x, y),
leads AS (
  SELECT a.x, a.y,
    first(b.x ORDER BY b.n_owners DESC, b.n_posts DESC, b.x, b.y) AS to_x,
    first(b.y ORDER BY b.n_owners DESC, b.n_posts DESC, b.x, b.y) AS to_y
  FROM tiles a JOIN tiles b ON b.y BETWEEN a.y - 1 AND a.y + 1 AND (b.x - a.x + 65537) % 65536 <= 2
  GROUP BY a.x, a.y
),
paths AS (
  SELECT * FROM leads
  UNION
  SELECT p.x, p.y, l.to_x, l.to_y FROM paths p JOIN leads l ON l.x = p.to_x AND l.y = p.to_y
),
ends AS (
  SELECT p.* FROM paths p JOIN leads l ON l.x = p.to_x AND l.y = p.to_y WHERE l.to_x = l.x AND l.to_y = l.y
),
members AS (SELECT e.to_x, e.to_y, e.x, e.y, p.owner, p.tags FROM placed p JOIN ends e ON e.x = p.x AND e.y = p.y),
tag_owners AS (
  SELECT to_x, to_y, tag, count(DISTINCT owner) AS n
  FROM (SELECT to_x, to_y, owner, unnest(tags) AS tag FROM members WHERE owner IS NOT NULL)
  WHERE tag IS NOT NULL GROUP BY ALL
),
names AS (SELECT to_x, to_y, first(tag ORDER BY n DESC, tag) AS tag FROM tag_owners GROUP BY ALL)
SELECT m.to_x AS x, m.to_y AS y, count(DISTINCT (m.x, m.y)) AS n_tiles, count(*) AS n_posts,
  count(DISTINCT m.owner) AS n_owners, any_value(n.tag) AS tag
FROM members m LEFT JOIN names n ON n.to_x = m.to_x AND n.to_y = m.to_y
GROUP BY m.to_x, m.to_y
