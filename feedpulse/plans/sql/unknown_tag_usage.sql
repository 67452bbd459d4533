WITH uses AS (
    SELECT tag_id, 'post' AS origin FROM post_tags
    UNION ALL SELECT tag_id, 'video' FROM view_tags
    UNION ALL SELECT tag_id, 'interest' FROM interest_tags
)
SELECT tag_id,
       count(*) FILTER (origin = 'post') AS post_uses,
       count(*) FILTER (origin = 'video') AS video_uses,
       count(*) FILTER (origin = 'interest') AS interest_uses
FROM uses ANTI JOIN tag_names USING (tag_id)
GROUP BY tag_id
