WITH
reported_videos AS (
    SELECT video_id
    FROM video_metrics
    WHERE metric = 'VIEW'
    GROUP BY video_id
    HAVING epoch_ms(max(publish_ms)) BETWEEN '2018-11-24' AND '2018-11-27'
),
leaderboard AS (
    SELECT count(video_id) AS n_posts
    FROM creator_posts
    WHERE published BETWEEN '2018-11-26' AND '2018-11-27'
    GROUP BY user_id
    ORDER BY n_posts DESC
    OFFSET 1
)
SELECT 'video_performance' AS report, DATE '2018-11-24' AS period_start,
       count(*) AS n_rows, coalesce(sum(engagement), 0)::BIGINT AS total
FROM viewed_videos JOIN reported_videos USING (video_id)
UNION ALL
SELECT 'tag_view_rates', DATE '2018-11-21', count(DISTINCT tag_id), coalesce(sum(metric_count), 0)::BIGINT
FROM view_tags JOIN master_tags USING (tag_id)
WHERE video_id IS NOT NULL AND metric_count IS NOT NULL
  AND published >= '2018-11-21' AND published < '2018-11-27'
  AND tag_id IN (SELECT tag_id FROM interest_tags WHERE audience IN ('login', 'anonymous'))
UNION ALL
SELECT 'tag_performance', DATE '2018-11-26', (SELECT count(*) FROM tag_names), coalesce(sum(points), 0)::BIGINT
FROM post_tags JOIN tag_names USING (tag_id)
WHERE NOT is_bot AND published BETWEEN '2018-11-26' AND '2018-11-27'
UNION ALL
SELECT 'top_creators_window', DATE '2018-11-26', count(*), coalesce(sum(n_posts), 0)::BIGINT
FROM leaderboard
