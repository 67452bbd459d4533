WITH
chosen AS (SELECT tag_id, count(*) AS n FROM interest_tags GROUP BY tag_id),
posted AS (SELECT tag_id, count(*) AS n FROM post_tags WHERE NOT is_bot GROUP BY tag_id),
watched AS (
    SELECT tag_id, count(metric_count) AS n, sum(metric_count) AS total
    FROM view_tags
    WHERE video_id IS NOT NULL
    GROUP BY tag_id
)
SELECT tag_id, tag_name,
       coalesce(chosen.n, 0) AS n_interested,
       coalesce(posted.n, 0) AS n_posts,
       coalesce(watched.n, 0) AS n_videos,
       coalesce(watched.total, 0)::BIGINT AS views,
       n_interested / nullif(n_posts + n_videos, 0) AS interest_per_item
FROM tag_names
LEFT JOIN chosen USING (tag_id)
LEFT JOIN posted USING (tag_id)
LEFT JOIN watched USING (tag_id)
