WITH
days AS (FROM generate_series(TIMESTAMP '2018-10-01', TIMESTAMP '2018-11-29', INTERVAL 1 DAY) AS d (opening)),
counts AS (
    SELECT opening::DATE AS report_date, user_id, count(video_id) AS n_posts
    FROM days JOIN creator_posts ON published BETWEEN opening AND opening + INTERVAL 1 DAY
    GROUP BY ALL
)
SELECT report_date, user_id, n_posts, first_name, last_name
FROM counts LEFT JOIN user_names USING (user_id)
QUALIFY row_number() OVER (PARTITION BY report_date ORDER BY n_posts DESC, user_id) > 1
