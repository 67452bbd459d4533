SELECT user_id, count(video_id) AS n_posts, first_name, last_name
FROM creator_posts LEFT JOIN user_names USING (user_id)
GROUP BY ALL
ORDER BY n_posts DESC, user_id
LIMIT 10 OFFSET 1
