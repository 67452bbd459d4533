SELECT video_id,
       count(DISTINCT metric) AS n_feeds,
       count(*) - n_feeds AS n_extra_rows,
       bool_or(metric = 'VIEW') AS has_view,
       count(DISTINCT publish_ms) FILTER (metric = 'VIEW') AS n_publish_times,
       count(DISTINCT title) AS n_titles,
       count(DISTINCT channel_name) AS n_channels
FROM video_metrics
WHERE video_id IS NOT NULL
GROUP BY video_id
HAVING n_extra_rows > 0 OR n_publish_times <> 1 OR n_titles > 1 OR n_channels > 1
