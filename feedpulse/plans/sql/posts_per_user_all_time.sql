SELECT n_posts, count(*) AS n_users
FROM (SELECT count(video_id) AS n_posts FROM creator_posts GROUP BY user_id)
GROUP BY n_posts
ORDER BY n_posts
