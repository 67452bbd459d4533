WITH
uses AS (
    SELECT unnest(tags) AS tag_id, metric_count
    FROM records
    WHERE list_key = 'dailyVideoView' AND video_id IS NOT NULL AND metric_count IS NOT NULL
      AND epoch_ms(publish_ms) >= '2018-11-21' AND epoch_ms(publish_ms) < '2018-11-27'
),
chosen AS (
    SELECT tag_id, CASE WHEN count(DISTINCT audience) = 2 THEN count(*) END AS n_users
    FROM (SELECT audience, unnest(tags) AS tag_id FROM exported_interests)
    GROUP BY tag_id
)
SELECT tag_id, sum(metric_count)::BIGINT AS views, count(*) AS n_videos, n_users,
       avg(metric_count) AS views_per_video, avg(metric_count) / n_users AS views_per_video_per_user
FROM uses JOIN master_tags USING (tag_id) JOIN chosen USING (tag_id)
GROUP BY tag_id, n_users
