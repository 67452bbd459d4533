SELECT follower_count AS n_followers, count(*) AS n_users
FROM active_followers
WHERE follower_count = (SELECT min(follower_count) FROM active_followers)
GROUP BY follower_count
