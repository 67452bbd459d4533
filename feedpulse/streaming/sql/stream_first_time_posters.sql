SELECT user_id, published AS first_publish_ts, video_id AS first_video_id,
       min(fetched_at) OVER (PARTITION BY user_id) AS first_seen_at
FROM creator_posts
WHERE published >= '2018-10-28'
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY published, video_id NULLS LAST) = 1
