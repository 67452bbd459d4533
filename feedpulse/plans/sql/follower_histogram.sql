SELECT lo::BIGINT AS bin_lo, hi::BIGINT AS bin_hi, format('({}, {}]', lo, hi) AS bin_label,
       (SELECT count(*) FROM active_followers WHERE follower_count > lo AND follower_count <= hi) AS n_users
FROM (VALUES (0, 10), (10, 20), (20, 50), (50, 100), (100, 500), (500, 1000), (1000, 2000)) AS bins (lo, hi)
ORDER BY bin_lo
