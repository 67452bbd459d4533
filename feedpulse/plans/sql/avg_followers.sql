SELECT CASE WHEN bool_and(follower_count IS NOT NULL) THEN sum(follower_count) / count(*) END AS avg_followers
FROM active_followers
