SELECT video_id, user_id, publish_ms, fetched_at,
       concat_ws(',',
           CASE WHEN video_id IS NULL THEN 'no_video_id' END,
           CASE WHEN user_id IS NULL THEN 'no_user_id' END,
           CASE WHEN publish_ms IS NULL THEN 'no_publish_time' END,
           CASE WHEN publish_ms < 1000000000000 THEN 'early_publish_time' END,
           CASE WHEN epoch_ms(publish_ms) > fetched_at THEN 'future_publish_time' END,
           CASE WHEN (view_count >= 0 AND like_count >= 0 AND share_count >= 0 AND comment_count >= 0)
                IS NOT TRUE THEN 'bad_counter' END,
           CASE WHEN json_type(CASE WHEN json_valid(tags_json) THEN tags_json END)
                IS DISTINCT FROM 'ARRAY' THEN 'bad_tags' END
       ) AS reasons
FROM posts
WHERE reasons <> ''
