WITH arrivals AS (
    SELECT min(published) AS published, min(fetched_at) AS arrived
    FROM read_posts
    WHERE video_id IS NOT NULL AND publish_ms >= 1000000000000
    GROUP BY video_id
)
SELECT published::DATE AS publish_date, count(*) AS n_posts,
       count(*) FILTER (arrived <= published::DATE + 1) / count(*) AS complete_after_0d,
       count(*) FILTER (arrived <= published::DATE + 2) / count(*) AS complete_after_1d,
       count(*) FILTER (arrived <= published::DATE + 4) / count(*) AS complete_after_3d,
       count(*) FILTER (arrived <= published::DATE + 8) / count(*) AS complete_after_7d,
       max(epoch_us(arrived) - epoch_us(published)) / 3600e6 AS max_lag_hours
FROM arrivals
GROUP BY 1
