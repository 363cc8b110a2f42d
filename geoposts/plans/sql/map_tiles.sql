SELECT CAST(zoom AS INTEGER) AS zoom, CAST(x AS INTEGER) AS x, CAST(y AS INTEGER) AS y, count(*) AS n_posts,
  first(post_id ORDER BY views DESC NULLS LAST, post_id NULLS LAST) AS top_post_id
FROM (
  SELECT zoom, post_id, views,
    greatest(0, least(2 ** zoom - 1, floor((longitude + 180) / 360 * 2 ** zoom))) AS x,
    greatest(0, least(2 ** zoom - 1, floor(
      (1 - asinh(tan(radians(greatest(-85.0511, least(85.0511, latitude))))) / pi()) / 2 * 2 ** zoom))) AS y
  FROM posts, range(17) zooms(zoom)
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
)
GROUP BY ALL
