SELECT CASE WHEN bool_and(following_count IS NOT NULL) THEN sum(following_count) / count(*) END AS avg_following
FROM active_following
