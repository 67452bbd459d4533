WITH ranked AS (
    SELECT date_trunc('week', published)::DATE AS week_start, count(video_id) AS n,
           row_number() OVER (PARTITION BY week_start ORDER BY n) AS place
    FROM creator_posts
    WHERE published IS NOT NULL
    GROUP BY week_start, user_id
)
SELECT week_start, count(*) AS n_creators, sum(n)::BIGINT AS n_posts, median(n)::DOUBLE AS median_posts,
       max(n) / nullif(n_posts, 0) AS leader_share,
       2 * sum(place * n) / nullif(n_creators * n_posts, 0) - (n_creators + 1) / n_creators AS gini
FROM ranked
GROUP BY week_start
