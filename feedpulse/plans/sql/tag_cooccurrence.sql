WITH
held AS MATERIALIZED (
    SELECT row_no, unnest(list_distinct(tags)) AS tag_id
    FROM (SELECT row_number() OVER () AS row_no, tags FROM read_posts WHERE NOT is_bot)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY tag_id) AS n FROM held)
SELECT a.tag_id AS tag_a, b.tag_id AS tag_b, count(*) AS n_posts,
       count(*) / (a.n + b.n - count(*)) AS jaccard,
       count(*) * (SELECT count(DISTINCT row_no) FROM held) / (a.n * b.n) AS lift
FROM sized AS a JOIN sized AS b ON a.row_no = b.row_no AND a.tag_id < b.tag_id
GROUP BY a.tag_id, b.tag_id, a.n, b.n
