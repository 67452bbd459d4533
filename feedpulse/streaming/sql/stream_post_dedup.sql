SELECT DISTINCT * EXCLUDE (fetched_at)
FROM posts
WHERE video_id IS NOT NULL
