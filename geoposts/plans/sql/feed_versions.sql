-- Valid delivered lines parsed with the raw fields, with their delivery coordinates.
feed_versions AS (
  SELECT file_name, line_no, delivered_at, r.*
  FROM (
    SELECT file_name, line_no, delivered_at,
      CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN json_transform(line,
        '{"id":"VARCHAR","media":"VARCHAR","views":"VARCHAR","placeId":"VARCHAR","title":"VARCHAR","url":"VARCHAR","description":"VARCHAR","owner":{"username":"VARCHAR"},"geoData":{"latitude":"DOUBLE","longitude":"DOUBLE","accuracy":"INTEGER"},"tags":[{"value":"VARCHAR"}],"dateTaken":"VARCHAR","datePosted":"VARCHAR","lastUpdate":"VARCHAR","familyFlag":"BOOLEAN","friendFlag":"BOOLEAN","publicFlag":"BOOLEAN","hasPeople":"BOOLEAN"}')
      END AS r
    FROM post_feed
    WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
  )
  WHERE r.id IS NOT NULL AND r.id <> ''
),
dump_versions AS (
  SELECT CAST(NULL AS VARCHAR) AS file_name, CAST(NULL AS BIGINT) AS line_no, CAST(NULL AS TIMESTAMP) AS delivered_at,
    id, media, views, placeId, title, url, description, owner, geoData, tags, dateTaken, datePosted, lastUpdate,
    familyFlag, friendFlag, publicFlag, hasPeople
  FROM post_records
)
