WITH
activity AS (
    SELECT user_id, count(video_id) AS n_posts, count(DISTINCT published::DATE) AS active_days,
           sum(points)::BIGINT AS engagement
    FROM creator_posts
    GROUP BY user_id
),
favourites AS (
    SELECT user_id, tag_id AS top_tag_id
    FROM post_tags
    GROUP BY user_id, tag_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, tag_id) = 1
)
SELECT user_id, first_name, last_name, n_posts, active_days, engagement, top_tag_id,
       (SELECT max(follower_count) FROM user_followers WHERE user_id = activity.user_id) AS follower_count,
       (SELECT max(following_count) FROM user_following WHERE user_id = activity.user_id) AS following_count,
       user_id IN (FROM leavers) AS uninstalled
FROM activity LEFT JOIN favourites USING (user_id) LEFT JOIN user_names USING (user_id)
