SELECT video_id, nullif(metric, '') AS metric, publish_ms, nullif(title, '') AS title,
       nullif(channel_name, '') AS channel_name, to_json(tags)::VARCHAR AS tags, metric_count
FROM video_metrics
