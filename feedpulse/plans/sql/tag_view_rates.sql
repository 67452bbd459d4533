WITH
watched AS (
    SELECT tag_id, sum(metric_count)::BIGINT AS views, count(*) AS n_videos
    FROM view_tags JOIN master_tags USING (tag_id)
    WHERE video_id IS NOT NULL AND metric_count IS NOT NULL
      AND published >= '2018-11-21' AND published < '2018-11-27'
    GROUP BY tag_id
),
chosen AS (
    SELECT tag_id, CASE WHEN count(DISTINCT audience) = 2 THEN count(*) END AS n_users
    FROM interest_tags
    WHERE audience IN ('login', 'anonymous')
    GROUP BY tag_id
)
SELECT tag_id, views, n_videos, n_users,
       views / n_videos AS views_per_video,
       views / n_videos / n_users AS views_per_video_per_user
FROM watched JOIN chosen USING (tag_id)
ORDER BY tag_id
