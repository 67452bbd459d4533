SELECT video_id,
       (sum(metric_count) FILTER (metric = 'VIEW'))::BIGINT AS views,
       (sum(metric_count) FILTER (metric = 'LIKE'))::BIGINT AS likes,
       (sum(metric_count) FILTER (metric = 'SHARE'))::BIGINT AS shares,
       (sum(metric_count) FILTER (metric = 'DOWNLOAD'))::BIGINT AS downloads,
       (sum(metric_count) FILTER (metric = 'WATCH_LATER'))::BIGINT AS watch_later
FROM video_metrics
WHERE video_id IS NOT NULL AND metric IN ('VIEW', 'LIKE', 'SHARE', 'DOWNLOAD', 'WATCH_LATER')
GROUP BY video_id
