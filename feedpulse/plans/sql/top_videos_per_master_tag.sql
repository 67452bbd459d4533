WITH filed AS (
    SELECT DISTINCT video_id, unnest(tags) AS tag_id FROM video_metrics WHERE metric = 'VIEW'
)
SELECT tag_id, tag_name,
       row_number() OVER (PARTITION BY tag_id ORDER BY engagement DESC, video_id) AS place,
       video_id, views, engagement
FROM filed
JOIN master_tags USING (tag_id)
JOIN viewed_videos USING (video_id)
LEFT JOIN tag_names USING (tag_id)
QUALIFY place <= 10
