WITH creators AS (SELECT count(video_id) AS n FROM creator_posts GROUP BY user_id)
SELECT lo::BIGINT AS bin_lo, hi::BIGINT AS bin_hi, format('({}, {}]', lo, hi) AS bin_label,
       (SELECT count(*) FROM creators WHERE n > lo AND n <= hi) AS n_users
FROM (VALUES (5, 10), (10, 1000)) AS bins (lo, hi)
ORDER BY bin_lo
