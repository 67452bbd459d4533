WITH
weeks AS (FROM generate_series(TIMESTAMP '2018-10-03', TIMESTAMP '2018-11-28', INTERVAL 7 DAY) AS w (opening)),
chosen AS (
    SELECT tag_id, CASE WHEN count(DISTINCT audience) = 2 THEN count(*) END AS n_users
    FROM interest_tags JOIN master_tags USING (tag_id)
    WHERE audience IN ('login', 'anonymous')
    GROUP BY tag_id
)
SELECT opening::DATE AS period_start, tag_id, sum(metric_count)::BIGINT AS views, count(*) AS n_videos,
       n_users, avg(metric_count) AS views_per_video, avg(metric_count) / n_users AS views_per_video_per_user
FROM weeks
JOIN view_tags ON published >= opening AND published < opening + INTERVAL 6 DAY
JOIN chosen USING (tag_id)
WHERE video_id IS NOT NULL AND metric_count IS NOT NULL
GROUP BY opening, tag_id, n_users
