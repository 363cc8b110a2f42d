-- One row per raw column: declared type, nulls, and whether it carries information.
  SELECT 'id' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE "id" IS NULL) AS BIGINT) AS n_null,
    CAST(count(*) FILTER (WHERE "id" IS NULL) AS DOUBLE) / count(*) AS null_ratio, true AS informative
  FROM post_records
UNION ALL
  SELECT 'media' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE "media" IS NULL) AS BIGINT) AS n_null,
    CAST(count(*) FILTER (WHERE "media" IS NULL) AS DOUBLE) / count(*) AS null_ratio, true AS informative
  FROM post_records
UNION ALL
  SELECT 'views' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE "views" IS NULL) AS BIGINT) AS n_null,
    CAST(count(*) FILTER (WHERE "views" IS NULL) AS DOUBLE) / count(*) AS null_ratio, true AS informative
  FROM post_records
UNION ALL
  SELECT 'placeId' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE "placeId" IS NULL) AS BIGINT) AS n_null,
    CAST(count(*) FILTER (WHERE "placeId" IS NULL) AS DOUBLE) / count(*) AS null_ratio, true AS informative
  FROM post_records
UNION ALL
  SELECT 'title' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE "title" IS NULL) AS BIGINT) AS n_null,
    CAST(count(*) FILTER (WHERE "title" IS NULL) AS DOUBLE) / count(*) AS null_ratio, true AS informative
  FROM post_records
UNION ALL
  SELECT 'url' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE "url" IS NULL) AS BIGINT) AS n_null,
    CAST(count(*) FILTER (WHERE "url" IS NULL) AS DOUBLE) / count(*) AS null_ratio, true AS informative
  FROM post_records
UNION ALL
  SELECT 'description' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE "description" IS NULL) AS BIGINT) AS n_null,
    CAST(count(*) FILTER (WHERE "description" IS NULL) AS DOUBLE) / count(*) AS null_ratio, true AS informative
  FROM post_records
UNION ALL
  SELECT 'owner' AS column_name, 'struct<username:string>' AS data_type, CAST(count(*) FILTER (WHERE "owner" IS NULL) AS BIGINT) AS n_null,
    CAST(count(*) FILTER (WHERE "owner" IS NULL) AS DOUBLE) / count(*) AS null_ratio, true AS informative
  FROM post_records
UNION ALL
  SELECT 'geoData' AS column_name, 'struct<latitude:double,longitude:double,accuracy:int>' AS data_type, CAST(count(*) FILTER (WHERE "geoData" IS NULL) AS BIGINT) AS n_null,
    CAST(count(*) FILTER (WHERE "geoData" IS NULL) AS DOUBLE) / count(*) AS null_ratio, true AS informative
  FROM post_records
UNION ALL
  SELECT 'tags' AS column_name, 'array<struct<value:string>>' AS data_type, CAST(count(*) FILTER (WHERE "tags" IS NULL) AS BIGINT) AS n_null,
    CAST(count(*) FILTER (WHERE "tags" IS NULL) AS DOUBLE) / count(*) AS null_ratio, true AS informative
  FROM post_records
UNION ALL
  SELECT 'dateTaken' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE "dateTaken" IS NULL) AS BIGINT) AS n_null,
    CAST(count(*) FILTER (WHERE "dateTaken" IS NULL) AS DOUBLE) / count(*) AS null_ratio, true AS informative
  FROM post_records
UNION ALL
  SELECT 'datePosted' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE "datePosted" IS NULL) AS BIGINT) AS n_null,
    CAST(count(*) FILTER (WHERE "datePosted" IS NULL) AS DOUBLE) / count(*) AS null_ratio, true AS informative
  FROM post_records
UNION ALL
  SELECT 'lastUpdate' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE "lastUpdate" IS NULL) AS BIGINT) AS n_null,
    CAST(count(*) FILTER (WHERE "lastUpdate" IS NULL) AS DOUBLE) / count(*) AS null_ratio, true AS informative
  FROM post_records
UNION ALL
  SELECT 'familyFlag' AS column_name, 'boolean' AS data_type, CAST(count(*) FILTER (WHERE "familyFlag" IS NULL) AS BIGINT) AS n_null,
    CAST(count(*) FILTER (WHERE "familyFlag" IS NULL) AS DOUBLE) / count(*) AS null_ratio, true AS informative
  FROM post_records
UNION ALL
  SELECT 'friendFlag' AS column_name, 'boolean' AS data_type, CAST(count(*) FILTER (WHERE "friendFlag" IS NULL) AS BIGINT) AS n_null,
    CAST(count(*) FILTER (WHERE "friendFlag" IS NULL) AS DOUBLE) / count(*) AS null_ratio, true AS informative
  FROM post_records
UNION ALL
  SELECT 'publicFlag' AS column_name, 'boolean' AS data_type, CAST(count(*) FILTER (WHERE "publicFlag" IS NULL) AS BIGINT) AS n_null,
    CAST(count(*) FILTER (WHERE "publicFlag" IS NULL) AS DOUBLE) / count(*) AS null_ratio, true AS informative
  FROM post_records
UNION ALL
  SELECT 'hasPeople' AS column_name, 'boolean' AS data_type, CAST(count(*) FILTER (WHERE "hasPeople" IS NULL) AS BIGINT) AS n_null,
    CAST(count(*) FILTER (WHERE "hasPeople" IS NULL) AS DOUBLE) / count(*) AS null_ratio, true AS informative
  FROM post_records
UNION ALL
  SELECT 'comments' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE "comments" IS NULL) AS BIGINT) AS n_null,
    CAST(count(*) FILTER (WHERE "comments" IS NULL) AS DOUBLE) / count(*) AS null_ratio, count(*) FILTER (WHERE "comments" IS DISTINCT FROM '0') > 0 AS informative
  FROM post_records
UNION ALL
  SELECT 'favorite' AS column_name, 'boolean' AS data_type, CAST(count(*) FILTER (WHERE "favorite" IS NULL) AS BIGINT) AS n_null,
    CAST(count(*) FILTER (WHERE "favorite" IS NULL) AS DOUBLE) / count(*) AS null_ratio, count(*) FILTER (WHERE "favorite") > 0 AS informative
  FROM post_records
UNION ALL
  SELECT 'primary' AS column_name, 'boolean' AS data_type, CAST(count(*) FILTER (WHERE "primary" IS NULL) AS BIGINT) AS n_null,
    CAST(count(*) FILTER (WHERE "primary" IS NULL) AS DOUBLE) / count(*) AS null_ratio, count(*) FILTER (WHERE "primary") > 0 AS informative
  FROM post_records
UNION ALL
  SELECT 'notes' AS column_name, 'array<string>' AS data_type, CAST(count(*) FILTER (WHERE "notes" IS NULL) AS BIGINT) AS n_null,
    CAST(count(*) FILTER (WHERE "notes" IS NULL) AS DOUBLE) / count(*) AS null_ratio, count(*) FILTER (WHERE "notes" IS NULL OR len("notes") > 0) > 0 AS informative
  FROM post_records
UNION ALL
  SELECT 'pathAlias' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE "pathAlias" IS NULL) AS BIGINT) AS n_null,
    CAST(count(*) FILTER (WHERE "pathAlias" IS NULL) AS DOUBLE) / count(*) AS null_ratio, count(*) FILTER (WHERE "pathAlias" IS DISTINCT FROM '') > 0 AS informative
  FROM post_records
UNION ALL
  SELECT 'mediaStatus' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE "mediaStatus" IS NULL) AS BIGINT) AS n_null,
    CAST(count(*) FILTER (WHERE "mediaStatus" IS NULL) AS DOUBLE) / count(*) AS null_ratio, count(DISTINCT "mediaStatus") + max(CASE WHEN "mediaStatus" IS NULL THEN 1 ELSE 0 END) <> 1 AS informative
  FROM post_records
UNION ALL
  SELECT 'urls' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE "urls" IS NULL) AS BIGINT) AS n_null,
    CAST(count(*) FILTER (WHERE "urls" IS NULL) AS DOUBLE) / count(*) AS null_ratio, false AS informative
  FROM post_records
UNION ALL
  SELECT 'iconFarm' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE "iconFarm" IS NULL) AS BIGINT) AS n_null,
    CAST(count(*) FILTER (WHERE "iconFarm" IS NULL) AS DOUBLE) / count(*) AS null_ratio, false AS informative
  FROM post_records
UNION ALL
  SELECT 'iconServer' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE "iconServer" IS NULL) AS BIGINT) AS n_null,
    CAST(count(*) FILTER (WHERE "iconServer" IS NULL) AS DOUBLE) / count(*) AS null_ratio, false AS informative
  FROM post_records
UNION ALL
  SELECT 'license' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE "license" IS NULL) AS BIGINT) AS n_null,
    CAST(count(*) FILTER (WHERE "license" IS NULL) AS DOUBLE) / count(*) AS null_ratio, false AS informative
  FROM post_records
UNION ALL
  SELECT 'farm' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE "farm" IS NULL) AS BIGINT) AS n_null,
    CAST(count(*) FILTER (WHERE "farm" IS NULL) AS DOUBLE) / count(*) AS null_ratio, false AS informative
  FROM post_records
UNION ALL
  SELECT 'secret' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE "secret" IS NULL) AS BIGINT) AS n_null,
    CAST(count(*) FILTER (WHERE "secret" IS NULL) AS DOUBLE) / count(*) AS null_ratio, false AS informative
  FROM post_records
UNION ALL
  SELECT 'server' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE "server" IS NULL) AS BIGINT) AS n_null,
    CAST(count(*) FILTER (WHERE "server" IS NULL) AS DOUBLE) / count(*) AS null_ratio, false AS informative
  FROM post_records
UNION ALL
  SELECT 'originalFormat' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE "originalFormat" IS NULL) AS BIGINT) AS n_null,
    CAST(count(*) FILTER (WHERE "originalFormat" IS NULL) AS DOUBLE) / count(*) AS null_ratio, false AS informative
  FROM post_records
UNION ALL
  SELECT 'originalHeight' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE "originalHeight" IS NULL) AS BIGINT) AS n_null,
    CAST(count(*) FILTER (WHERE "originalHeight" IS NULL) AS DOUBLE) / count(*) AS null_ratio, false AS informative
  FROM post_records
UNION ALL
  SELECT 'originalSecret' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE "originalSecret" IS NULL) AS BIGINT) AS n_null,
    CAST(count(*) FILTER (WHERE "originalSecret" IS NULL) AS DOUBLE) / count(*) AS null_ratio, false AS informative
  FROM post_records
UNION ALL
  SELECT 'originalWidth' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE "originalWidth" IS NULL) AS BIGINT) AS n_null,
    CAST(count(*) FILTER (WHERE "originalWidth" IS NULL) AS DOUBLE) / count(*) AS null_ratio, false AS informative
  FROM post_records
UNION ALL
  SELECT 'rotation' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE "rotation" IS NULL) AS BIGINT) AS n_null,
    CAST(count(*) FILTER (WHERE "rotation" IS NULL) AS DOUBLE) / count(*) AS null_ratio, false AS informative
  FROM post_records
