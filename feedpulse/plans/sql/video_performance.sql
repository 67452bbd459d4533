WITH latest AS (
    SELECT video_id, epoch_ms(publish_ms) AS publish_ts, title, channel_name,
           to_json(tags)::VARCHAR AS tags_text
    FROM video_metrics
    WHERE metric = 'VIEW'
    QUALIFY row_number() OVER (
        PARTITION BY video_id ORDER BY publish_ms DESC, title DESC, channel_name DESC, tags_text DESC
    ) = 1
)
SELECT video_id, publish_ts, title, channel_name, tags_text AS tags,
       views, likes, shares, downloads, watch_later, engagement,
       CASE WHEN channel_name = 'house' THEN 'image' ELSE 'video' END AS format
FROM latest JOIN viewed_videos USING (video_id)
WHERE publish_ts BETWEEN '2018-11-24' AND '2018-11-27'
ORDER BY views DESC, video_id
