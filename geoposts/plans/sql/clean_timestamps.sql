SELECT * EXCLUDE (taken_year) FROM posts
