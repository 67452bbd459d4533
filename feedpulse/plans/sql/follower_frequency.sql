WITH
bins (lo, hi) AS (VALUES (0, 10), (10, 20), (20, 50), (50, 100), (100, 500), (500, 1000), (1000, 2000)),
ranked AS (
    SELECT follower_count AS n_followers, cume_dist() OVER (ORDER BY follower_count) AS cumulative_share
    FROM active_followers
    WHERE follower_count IS NOT NULL
)
SELECT n_followers, count(*) AS n_users, cumulative_share, '(' || lo || ', ' || hi || ']' AS bin_label
FROM ranked LEFT JOIN bins ON n_followers > lo AND n_followers <= hi
GROUP BY ALL
