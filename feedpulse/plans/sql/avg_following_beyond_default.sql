SELECT avg(following_count) AS avg_following
FROM active_following
WHERE following_count > 1
