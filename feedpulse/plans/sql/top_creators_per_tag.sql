WITH earned AS (
    SELECT tag_id, user_id, count(*) AS n_posts, sum(points)::BIGINT AS engagement
    FROM post_tags JOIN tag_names USING (tag_id)
    WHERE user_id IS NOT NULL AND NOT is_bot
    GROUP BY ALL
)
SELECT tag_id, row_number() OVER (PARTITION BY tag_id ORDER BY engagement DESC, user_id) AS place,
       user_id, first_name, last_name, n_posts, engagement
FROM earned LEFT JOIN user_names USING (user_id)
QUALIFY place <= 5
