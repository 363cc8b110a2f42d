-- Clean posts from raw records, as the load job derives them (cut-off 2024-01-01).
flat AS (
  SELECT
    TRY_CAST(id AS BIGINT) AS post_id,
    owner.username AS owner,
    media,
    TRY_CAST(regexp_replace(views, '^\s+|\s+$', '', 'g') AS BIGINT) AS views,
    placeId AS place_id,
    geoData.latitude AS latitude,
    geoData.longitude AS longitude,
    geoData.accuracy AS accuracy,
    coalesce(list_transform(tags, lambda t: t.value), CAST([] AS VARCHAR[])) AS tags,
    dateTaken AS date_taken,
    datePosted AS date_posted,
    lastUpdate AS last_update,
    title,
    coalesce(description, 'No description') AS description,
    url,
    coalesce(familyFlag, false) AS family_flag,
    coalesce(friendFlag, false) AS friend_flag,
    coalesce(publicFlag, false) AS public_flag,
    coalesce(hasPeople, false) AS has_people
  FROM raw_posts
  WHERE geoData IS NOT NULL
),
dated AS (
  SELECT
    post_id, owner, media, views, place_id, latitude, longitude, accuracy, tags,
    coalesce(try_strptime(replace(replace(date_taken, '1000', '2000'), '0001', '2001'), '%Y-%m-%d %H:%M:%S'),
             try_strptime(replace(replace(date_taken, '1000', '2000'), '0001', '2001'), '%b %d, %Y %I:%M:%S %p')) AS date_taken,
    coalesce(try_strptime(date_posted, '%Y-%m-%d %H:%M:%S'), try_strptime(date_posted, '%b %d, %Y %I:%M:%S %p')) AS date_posted,
    coalesce(try_strptime(last_update, '%Y-%m-%d %H:%M:%S'), try_strptime(last_update, '%b %d, %Y %I:%M:%S %p')) AS last_update,
    title, description, url, family_flag, friend_flag, public_flag, has_people
  FROM flat
),
posts AS (
  SELECT *, CAST(year(date_taken) AS INTEGER) AS taken_year
  FROM dated
  WHERE NOT coalesce(date_posted > TIMESTAMP '2024-01-01 00:00:00', false)
    AND NOT coalesce(date_posted < date_taken, false)
)
