SELECT from_place, to_place, count(*) AS n_moves, count(DISTINCT owner) AS n_owners
FROM (
  SELECT owner, place_id AS to_place,
    lag(place_id) OVER (PARTITION BY owner ORDER BY date_taken, post_id NULLS FIRST, place_id) AS from_place
  FROM posts WHERE owner IS NOT NULL AND date_taken IS NOT NULL AND place_id <> ''
)
WHERE from_place <> to_place
GROUP BY from_place, to_place
