WITH
daily AS (
    SELECT video_id, coalesce(sum(metric_count), 0)::BIGINT AS day_views FROM daily_views GROUP BY ALL
),
weekly AS (SELECT video_id, views AS week_views FROM viewed_videos)
SELECT video_id, day_views, week_views, day_views / nullif(week_views, 0) AS day_share,
       CASE WHEN week_views IS NULL THEN 'daily_only'
            WHEN day_views IS NULL THEN 'weekly_only'
            WHEN day_views > week_views THEN 'inconsistent'
            WHEN 7 * day_views > week_views THEN 'gaining'
            ELSE 'not_gaining' END AS status
FROM daily FULL JOIN weekly USING (video_id)
WHERE video_id IS NOT NULL
