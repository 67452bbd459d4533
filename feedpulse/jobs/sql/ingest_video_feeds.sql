SELECT response_id, metric, record_no, video_id, publish_ms, title, channel_name,
       to_json(tags)::VARCHAR AS tags, metric_count
FROM records JOIN weekly_lists USING (list_key)
