WITH RECURSIVE
active AS MATERIALIZED (
    SELECT DISTINCT user_id, published::DATE AS day
    FROM creator_posts
    WHERE published >= '2018-10-01' AND published < '2018-11-30'
),
runs (user_id, day, length) AS (
    SELECT user_id, day, 1::BIGINT FROM active
    UNION ALL
    SELECT active.user_id, active.day, length + 1
    FROM runs JOIN active ON active.user_id = runs.user_id AND active.day = runs.day + 1
)
SELECT user_id, count(DISTINCT day) AS active_days, max(length) AS longest_streak,
       coalesce(max(length) FILTER (day = '2018-11-29'), 0) AS current_streak,
       max(day) AS last_active_date
FROM runs
GROUP BY user_id
