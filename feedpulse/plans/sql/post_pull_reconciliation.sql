WITH
deliveries AS (
    SELECT 'stored' AS side, * FROM posts
    UNION ALL
    SELECT 'pulled', video_id, user_id, publish_ms, tags_json,
           view_count, like_count, share_count, comment_count, fetched_at
    FROM listed_records JOIN api_responses USING (response_id, endpoint)
    WHERE endpoint = 'posts'
),
latest AS (
    SELECT *, coalesce(view_count, 0) + 5 * coalesce(like_count, 0)
                  + 10 * coalesce(share_count, 0) + 10 * coalesce(comment_count, 0) AS points
    FROM deliveries
    WHERE video_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY side, video_id
        ORDER BY fetched_at DESC, view_count DESC, like_count DESC, share_count DESC,
                 comment_count DESC, user_id DESC, publish_ms DESC, tags_json DESC
    ) = 1
)
SELECT video_id,
       CASE WHEN s.side IS NULL THEN 'missing'
            WHEN (p.user_id, p.publish_ms) IS DISTINCT FROM (s.user_id, s.publish_ms) THEN 'conflict'
            WHEN p.view_count < s.view_count OR p.like_count < s.like_count
                 OR p.share_count < s.share_count OR p.comment_count < s.comment_count THEN 'counter_fell'
            WHEN (p.view_count, p.like_count, p.share_count, p.comment_count, p.tags_json) IS DISTINCT FROM
                 (s.view_count, s.like_count, s.share_count, s.comment_count, s.tags_json) THEN 'changed'
            ELSE 'same' END AS finding,
       p.points - s.points AS engagement_gain
FROM (FROM latest WHERE side = 'pulled') AS p
LEFT JOIN (FROM latest WHERE side = 'stored') AS s USING (video_id)
