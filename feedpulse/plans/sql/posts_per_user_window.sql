SELECT n_posts, count(*) AS n_users
FROM (
    SELECT count(video_id) AS n_posts
    FROM creator_posts
    WHERE published BETWEEN '2018-11-26' AND '2018-11-27'
    GROUP BY user_id
)
GROUP BY n_posts
ORDER BY n_posts
