WITH
instants AS (
    SELECT user_id, published, count(*) AS n,
           publish_ms - lag(publish_ms) OVER (PARTITION BY user_id ORDER BY publish_ms) AS pause_ms
    FROM read_posts
    WHERE user_id IS NOT NULL AND published IS NOT NULL
    GROUP BY user_id, published, publish_ms
),
numbered AS (
    SELECT *, sum(if(pause_ms > 1800000, 1, 0)) OVER (PARTITION BY user_id ORDER BY published) AS session
    FROM instants
)
SELECT user_id, min(published) AS session_start, max(published) AS session_end, sum(n)::BIGINT AS n_posts
FROM numbered
GROUP BY user_id, session
