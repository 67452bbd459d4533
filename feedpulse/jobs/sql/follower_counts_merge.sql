WITH
stored AS (SELECT user_id, max(follower_count) AS n FROM user_followers WHERE user_id IS NOT NULL GROUP BY ALL),
pulled AS (
    SELECT user_id, max(follower_count) AS n
    FROM listed_records
    WHERE endpoint = 'followers' AND user_id IS NOT NULL
    GROUP BY ALL
)
SELECT user_id, stored.n AS old_count, coalesce(pulled.n, stored.n) AS follower_count,
       follower_count - old_count AS gain,
       CASE WHEN stored.user_id IS NULL THEN 'inserted'
            WHEN follower_count IS DISTINCT FROM old_count THEN 'updated'
            ELSE 'unchanged' END AS action
FROM stored FULL JOIN pulled USING (user_id)
