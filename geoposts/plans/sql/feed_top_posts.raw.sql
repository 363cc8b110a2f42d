raw_posts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY TRY_CAST(id AS BIGINT)
      ORDER BY coalesce(try_strptime(lastUpdate, '%Y-%m-%d %H:%M:%S'), try_strptime(lastUpdate, '%b %d, %Y %I:%M:%S %p')) DESC NULLS LAST,
        delivered_at DESC NULLS LAST, file_name DESC NULLS LAST, line_no DESC NULLS LAST,
        TRY_CAST(regexp_replace(views, '^\s+|\s+$', '', 'g') AS BIGINT) DESC NULLS LAST) AS rn
    FROM feed_versions
    WHERE TRY_CAST(id AS BIGINT) IS NOT NULL
  ) WHERE rn = 1
)
