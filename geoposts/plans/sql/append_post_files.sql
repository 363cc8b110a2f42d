-- The dump's rows followed by every delivered line that is a JSON object, by field name.
SELECT "id", "media", "views", "placeId", "title", "url", "description", "owner", "geoData", "tags", "dateTaken", "datePosted", "lastUpdate", "familyFlag", "friendFlag", "publicFlag", "hasPeople", "comments", "favorite", "primary", "notes", "pathAlias", "mediaStatus", "urls", "iconFarm", "iconServer", "license", "farm", "secret", "server", "originalFormat", "originalHeight", "originalSecret", "originalWidth", "rotation" FROM post_records
UNION ALL
SELECT r."id" AS "id", r."media" AS "media", r."views" AS "views", r."placeId" AS "placeId", r."title" AS "title", r."url" AS "url", r."description" AS "description", r."owner" AS "owner", r."geoData" AS "geoData", r."tags" AS "tags", r."dateTaken" AS "dateTaken", r."datePosted" AS "datePosted", r."lastUpdate" AS "lastUpdate", r."familyFlag" AS "familyFlag", r."friendFlag" AS "friendFlag", r."publicFlag" AS "publicFlag", r."hasPeople" AS "hasPeople", r."comments" AS "comments", r."favorite" AS "favorite", r."primary" AS "primary", r."notes" AS "notes", r."pathAlias" AS "pathAlias", r."mediaStatus" AS "mediaStatus", r."urls" AS "urls", r."iconFarm" AS "iconFarm", r."iconServer" AS "iconServer", r."license" AS "license", r."farm" AS "farm", r."secret" AS "secret", r."server" AS "server", r."originalFormat" AS "originalFormat", r."originalHeight" AS "originalHeight", r."originalSecret" AS "originalSecret", r."originalWidth" AS "originalWidth", r."rotation" AS "rotation"
FROM (
  SELECT CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN json_transform(line,
      '{"id":"VARCHAR","media":"VARCHAR","views":"VARCHAR","placeId":"VARCHAR","title":"VARCHAR","url":"VARCHAR","description":"VARCHAR","owner":{"username":"VARCHAR"},"geoData":{"latitude":"DOUBLE","longitude":"DOUBLE","accuracy":"INTEGER"},"tags":[{"value":"VARCHAR"}],"dateTaken":"VARCHAR","datePosted":"VARCHAR","lastUpdate":"VARCHAR","familyFlag":"BOOLEAN","friendFlag":"BOOLEAN","publicFlag":"BOOLEAN","hasPeople":"BOOLEAN","comments":"VARCHAR","favorite":"BOOLEAN","primary":"BOOLEAN","notes":["VARCHAR"],"pathAlias":"VARCHAR","mediaStatus":"VARCHAR","urls":"VARCHAR","iconFarm":"VARCHAR","iconServer":"VARCHAR","license":"VARCHAR","farm":"VARCHAR","secret":"VARCHAR","server":"VARCHAR","originalFormat":"VARCHAR","originalHeight":"VARCHAR","originalSecret":"VARCHAR","originalWidth":"VARCHAR","rotation":"VARCHAR"}') END AS r
  FROM post_feed
  WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
)
