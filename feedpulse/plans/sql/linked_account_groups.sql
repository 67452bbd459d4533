WITH RECURSIVE
moments AS (SELECT DISTINCT user_id, publish_ms, tags_json FROM posts),
links AS MATERIALIZED (
    SELECT DISTINCT a.user_id, b.user_id AS linked_id
    FROM moments AS a JOIN moments AS b USING (publish_ms, tags_json)
    WHERE a.user_id <> b.user_id
),
reachable (origin, user_id) AS (
    SELECT user_id, user_id FROM links
    UNION
    SELECT origin, linked_id FROM reachable JOIN links USING (user_id)
),
members AS (
    SELECT user_id, min(origin) AS group_id, user_id IN (FROM bots) AS is_bot FROM reachable GROUP BY user_id
)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       is_bot, count(*) FILTER (is_bot) OVER (PARTITION BY group_id) AS n_bots
FROM members
