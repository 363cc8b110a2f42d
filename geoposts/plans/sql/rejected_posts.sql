SELECT id, reason FROM (
  SELECT id,
    CASE
      WHEN geoData IS NULL THEN 'no_location'
      WHEN coalesce(posted > TIMESTAMP '2024-01-01 00:00:00', false) THEN 'posted_after_as_of'
      WHEN coalesce(posted < taken, false) THEN 'posted_before_taken'
    END AS reason
  FROM (
    SELECT id, geoData,
      coalesce(try_strptime(replace(replace(dateTaken, '1000', '2000'), '0001', '2001'), '%Y-%m-%d %H:%M:%S'),
               try_strptime(replace(replace(dateTaken, '1000', '2000'), '0001', '2001'), '%b %d, %Y %I:%M:%S %p')) AS taken,
      coalesce(try_strptime(datePosted, '%Y-%m-%d %H:%M:%S'), try_strptime(datePosted, '%b %d, %Y %I:%M:%S %p')) AS posted
    FROM post_records
  )
) WHERE reason IS NOT NULL
