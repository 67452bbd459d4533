SELECT user_id, count(video_id) AS n_posts, first_name, last_name
FROM creator_posts LEFT JOIN user_names USING (user_id)
WHERE published BETWEEN '2018-11-26' AND '2018-11-27'
GROUP BY ALL
ORDER BY n_posts DESC, user_id
OFFSET 1
