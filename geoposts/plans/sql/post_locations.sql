SELECT post_id, latitude, longitude FROM posts
ORDER BY post_id ASC NULLS LAST, last_update DESC NULLS LAST LIMIT 100
