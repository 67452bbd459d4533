SELECT opening::DATE AS report_date,
       count(*) FILTER (fetched_at <= '2018-11-27') AS total_before,
       count(published) AS total_posts,
       count(*) FILTER (NOT is_bot) AS organic_posts,
       count(*) FILTER (is_bot) AS seeded_posts,
       total_posts > total_before AS rewritten
FROM generate_series(TIMESTAMP '2018-10-01', TIMESTAMP '2018-11-26', INTERVAL 1 DAY) AS days (opening)
LEFT JOIN read_posts ON published BETWEEN opening AND opening + INTERVAL 1 DAY
GROUP BY opening
