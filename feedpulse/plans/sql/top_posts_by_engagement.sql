WITH best AS (
    SELECT published::DATE AS publish_date, video_id, max(points) AS engagement
    FROM read_posts
    WHERE video_id IS NOT NULL AND published IS NOT NULL AND NOT is_bot
    GROUP BY ALL
)
SELECT publish_date,
       row_number() OVER (PARTITION BY publish_date ORDER BY engagement DESC, video_id) AS place,
       video_id, engagement
FROM best
QUALIFY place <= 10
