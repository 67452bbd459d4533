WITH latest AS (
    SELECT video_id, channel_name
    FROM video_metrics
    WHERE metric = 'VIEW'
    QUALIFY row_number() OVER (
        PARTITION BY video_id ORDER BY publish_ms DESC, title DESC, channel_name DESC
    ) = 1
)
SELECT channel_name,
       CASE WHEN channel_name = 'house' THEN 'image' ELSE 'video' END AS format,
       count(*) AS n_videos,
       sum(views)::BIGINT AS views,
       sum(engagement)::BIGINT AS engagement,
       avg(engagement) AS engagement_per_video,
       median(views)::DOUBLE AS median_views
FROM latest JOIN viewed_videos USING (video_id)
GROUP BY channel_name
