WITH labelled AS (
    SELECT coalesce(strftime(published, '%Y-%m-%d'), 'unknown') AS day,
           CASE WHEN is_bot THEN 'seeded' ELSE 'organic' END AS kind, user_id, points
    FROM read_posts
)
SELECT coalesce(day, 'all') AS publish_day, coalesce(kind, 'all') AS account_kind,
       count(*) AS n_posts, count(DISTINCT user_id) AS n_creators,
       sum(points)::BIGINT AS engagement, avg(points) AS engagement_per_post
FROM labelled
GROUP BY CUBE (day, kind)
HAVING count(*) > 0
