WITH
marked AS (
    SELECT *, video_id IS NULL OR row_number() OVER (
               PARTITION BY video_id
               ORDER BY fetched_at DESC, view_count DESC, like_count DESC, share_count DESC,
                        comment_count DESC, user_id DESC, publish_ms DESC, tags_json DESC
           ) = 1 AS is_current
    FROM read_posts
),
uses AS (
    SELECT unnest(tags) AS tag_id, points, is_current
    FROM marked
    WHERE NOT is_bot AND published BETWEEN '2018-11-26' AND '2018-11-27'
)
SELECT tag_id, count(points) AS n_posts, coalesce(sum(points), 0)::BIGINT AS engagement,
       count(*) FILTER (is_current) AS n_current_posts,
       coalesce(sum(points) FILTER (is_current), 0)::BIGINT AS current_engagement,
       (engagement - current_engagement) / nullif(current_engagement, 0) AS overcount
FROM tag_names LEFT JOIN uses USING (tag_id)
GROUP BY tag_id
