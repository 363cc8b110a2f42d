-- Places and locations of every owner, widest reach first.
SELECT CAST(row_number() OVER (ORDER BY n_places DESC, n_locations DESC, owner) AS INTEGER) AS owner_rank, owner, n_places, n_locations
FROM (
    SELECT owner, count(DISTINCT place_id) AS n_places,
           count(DISTINCT CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN (latitude, longitude) END) AS n_locations
    FROM posts WHERE owner IS NOT NULL GROUP BY owner
)
