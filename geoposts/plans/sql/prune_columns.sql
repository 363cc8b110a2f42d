-- The columns pruning keeps on the shipped records, every row kept.
SELECT "id", "media", "views", "placeId", "title", "url", "description", "owner", "geoData", "tags", "dateTaken", "datePosted", "lastUpdate", "familyFlag", "friendFlag", "publicFlag", "hasPeople", "comments", "favorite", "pathAlias" FROM post_records
