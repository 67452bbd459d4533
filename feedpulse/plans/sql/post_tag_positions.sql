FROM (
    SELECT video_id, user_id, generate_subscripts(tags, 1) - 1 AS tag_pos, unnest(tags) AS tag_id
    FROM read_posts
)
WHERE tag_id IS NOT NULL
