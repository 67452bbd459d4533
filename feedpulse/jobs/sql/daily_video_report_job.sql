WITH
feeds AS (FROM records JOIN weekly_lists USING (list_key) WHERE video_id IS NOT NULL),
latest AS (
    SELECT video_id, epoch_ms(publish_ms) AS publish_ts, title, channel_name,
           to_json(tags)::VARCHAR AS tags_text
    FROM feeds
    WHERE metric = 'VIEW'
    QUALIFY row_number() OVER (
        PARTITION BY video_id ORDER BY publish_ms DESC, title DESC, channel_name DESC, tags_text DESC
    ) = 1
),
counts AS (
    SELECT video_id,
           coalesce(sum(metric_count) FILTER (metric = 'VIEW'), 0)::BIGINT AS views,
           coalesce(sum(metric_count) FILTER (metric = 'LIKE'), 0)::BIGINT AS likes,
           coalesce(sum(metric_count) FILTER (metric = 'SHARE'), 0)::BIGINT AS shares,
           coalesce(sum(metric_count) FILTER (metric = 'DOWNLOAD'), 0)::BIGINT AS downloads,
           coalesce(sum(metric_count) FILTER (metric = 'WATCH_LATER'), 0)::BIGINT AS watch_later
    FROM feeds
    GROUP BY video_id
)
SELECT video_id, publish_ts, title, channel_name, tags_text AS tags,
       views, likes, shares, downloads, watch_later,
       views + 5 * likes + 10 * (shares + downloads + watch_later) AS engagement,
       CASE WHEN channel_name = 'house' THEN 'image' ELSE 'video' END AS format
FROM latest JOIN counts USING (video_id)
WHERE publish_ts BETWEEN '2018-11-24' AND '2018-11-27'
