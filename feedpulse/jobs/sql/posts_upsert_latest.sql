SELECT *, min(fetched_at) OVER (PARTITION BY video_id) AS first_fetched_at
FROM posts
WHERE video_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY video_id
    ORDER BY fetched_at DESC, view_count DESC, like_count DESC, share_count DESC, comment_count DESC,
             user_id DESC, publish_ms DESC, tags_json DESC
) = 1
