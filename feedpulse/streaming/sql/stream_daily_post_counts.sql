SELECT published::DATE AS publish_date,
       count(*) AS total_posts,
       count(*) FILTER (NOT is_bot) AS organic_posts,
       count(*) FILTER (is_bot) AS seeded_posts,
       count(*) FILTER (fetched_at > published + INTERVAL 24 HOUR) AS late_posts
FROM read_posts
WHERE published IS NOT NULL
GROUP BY ALL
