WITH
pulled_posts AS (
    SELECT user_id, epoch_ms(publish_ms) AS published, coalesce(user_id IN (FROM bots), false) AS is_bot
    FROM listed_records
    WHERE endpoint = 'posts'
),
day_posts AS (FROM pulled_posts WHERE published BETWEEN '2018-11-26' AND '2018-11-27'),
earlier_posts AS (FROM pulled_posts WHERE published BETWEEN '2018-10-28' AND '2018-11-26'),
active AS (
    FROM listed_records
    ANTI JOIN bots USING (user_id)
    ANTI JOIN (FROM listed_records WHERE endpoint = 'uninstalls') USING (user_id)
),
followed AS (SELECT follower_count AS n FROM active WHERE endpoint = 'followers'),
follows AS (SELECT following_count AS n FROM active WHERE endpoint = 'following')
SELECT (SELECT count(*) FROM day_posts) AS total_posts,
       (SELECT count(*) FROM day_posts WHERE NOT is_bot) AS organic_posts,
       (SELECT count(*) FROM day_posts WHERE is_bot) AS seeded_posts,
       (SELECT count(DISTINCT user_id) FROM day_posts ANTI JOIN earlier_posts USING (user_id)
        WHERE NOT is_bot) AS first_time_posters,
       (SELECT CASE WHEN count(n) = count(*) THEN avg(n) END FROM followed) AS avg_followers,
       (SELECT min(n) FROM followed) AS min_followers,
       (SELECT count(*) FROM followed WHERE n IS NOT NULL GROUP BY n ORDER BY n LIMIT 1) AS min_follower_users,
       (SELECT CASE WHEN count(n) = count(*) THEN avg(n) END FROM follows) AS avg_following,
       (SELECT avg(n) FROM follows WHERE n > 1) AS avg_following_beyond_default
