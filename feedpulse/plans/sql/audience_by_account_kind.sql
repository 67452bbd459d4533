WITH counts AS (
    SELECT 'followers' AS count_kind, user_id, follower_count AS n FROM user_followers
    UNION ALL
    SELECT 'following', user_id, following_count FROM user_following
)
SELECT count_kind,
       CASE WHEN user_id IN (FROM bots) THEN 'seeded' WHEN user_id IN (FROM leavers) THEN 'uninstalled'
            ELSE 'active' END AS account_kind,
       count(*) AS n_rows, count(*) - count(n) AS n_null_counts,
       avg(n) AS mean_count, median(n)::DOUBLE AS median_count, max(n) AS max_count
FROM counts
GROUP BY 1, 2
