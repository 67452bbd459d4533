SELECT user_id, count(*) AS n_posts,
       count(*) FILTER (published BETWEEN '2018-11-26' AND '2018-11-27') AS n_window_posts,
       sum(points)::BIGINT AS engagement, max(published) AS last_publish_ts
FROM read_posts
WHERE is_bot
GROUP BY user_id
