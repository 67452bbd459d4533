WITH
days AS (
    SELECT opening::DATE AS report_date
    FROM generate_series(TIMESTAMP '2018-10-01', TIMESTAMP '2018-11-29', INTERVAL 1 DAY) AS d (opening)
),
active AS (SELECT DISTINCT user_id, published::DATE AS day FROM creator_posts)
SELECT report_date,
       count(DISTINCT user_id) FILTER (day = report_date) AS creators_1d,
       count(DISTINCT user_id) FILTER (day > report_date - 7) AS creators_7d,
       count(DISTINCT user_id) AS creators_30d,
       creators_1d / nullif(creators_30d, 0) AS stickiness
FROM days LEFT JOIN active ON day BETWEEN report_date - 29 AND report_date
GROUP BY report_date
