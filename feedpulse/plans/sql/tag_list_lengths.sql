WITH lists AS (
    SELECT 'posts' AS table_name, tags FROM read_posts
    UNION ALL SELECT 'daily_views', tags FROM daily_views
    UNION ALL SELECT 'interests', tags FROM read_interests
)
SELECT table_name, coalesce(list_count(tags), 0) AS n_tags, count(*) AS n_rows
FROM lists
GROUP BY ALL
