WITH
bins (lo, hi) AS (VALUES (0, 10), (10, 20), (20, 50), (50, 100), (100, 500), (500, 1000), (1000, 2000)),
users AS (
    SELECT user_id, max(follower_count) AS n, user_id IN (FROM leavers) AS has_left
    FROM user_followers ANTI JOIN bots USING (user_id)
    WHERE user_id IS NOT NULL AND follower_count IS NOT NULL
    GROUP BY user_id
)
SELECT CASE WHEN n <= 0 THEN '<=0' WHEN n > 2000 THEN '>2000' ELSE format('({}, {}]', lo, hi) END AS bin_label,
       count(DISTINCT user_id) AS n_users,
       count(DISTINCT user_id) FILTER (points IS NOT NULL) AS n_posters,
       count(points) AS n_posts,
       avg(points) AS engagement_per_post,
       count(DISTINCT user_id) FILTER (has_left) / count(DISTINCT user_id) AS uninstall_rate
FROM users LEFT JOIN bins ON n > lo AND n <= hi LEFT JOIN read_posts USING (user_id)
GROUP BY 1
