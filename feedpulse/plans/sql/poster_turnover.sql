WITH counts AS (
    SELECT user_id,
           count(*) FILTER (published BETWEEN '2018-11-26' AND '2018-11-27') AS n_window_posts,
           count(*) FILTER (published BETWEEN '2018-10-28' AND '2018-11-26') AS n_lookback_posts
    FROM creator_posts
    GROUP BY user_id
)
SELECT user_id,
       CASE WHEN n_lookback_posts = 0 THEN 'new' WHEN n_window_posts = 0 THEN 'lapsed'
            ELSE 'returning' END AS status,
       n_window_posts, n_lookback_posts
FROM counts
WHERE n_window_posts + n_lookback_posts > 0
