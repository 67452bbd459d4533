SELECT response_id, record_no, video_id, user_id,
       epoch_ms(publish_ms) AS publish_ts, publish_ts::DATE AS publish_date,
       tags_json, view_count, like_count, share_count, comment_count
FROM listed_records
WHERE endpoint = 'posts'
