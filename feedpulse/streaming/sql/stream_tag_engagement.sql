WITH windowed AS (
    SELECT time_bucket(INTERVAL 6 HOUR, published) - to_hours(unnest([0, 6, 12, 18])) AS window_start,
           tag_id, points
    FROM post_tags
    WHERE NOT is_bot AND published IS NOT NULL
)
SELECT window_start, tag_id, tag_name, count(*) AS n_posts, sum(points)::BIGINT AS engagement
FROM windowed JOIN tag_names USING (tag_id)
GROUP BY ALL
