WITH
days AS (FROM generate_series(TIMESTAMP '2018-10-28', TIMESTAMP '2018-11-29', INTERVAL 1 DAY) AS d (opening)),
known AS (
    SELECT DISTINCT opening, user_id, true AS is_old
    FROM days JOIN creator_posts ON published BETWEEN '2018-10-28' AND opening
)
SELECT opening::DATE AS report_date,
       count(published) AS total_posts,
       count(*) FILTER (NOT is_bot) AS organic_posts,
       count(*) FILTER (is_bot) AS seeded_posts,
       count(DISTINCT user_id) FILTER (NOT is_bot AND is_old IS NULL) AS first_time_posters
FROM days
LEFT JOIN read_posts ON published BETWEEN opening AND opening + INTERVAL 1 DAY
LEFT JOIN known USING (opening, user_id)
GROUP BY opening
