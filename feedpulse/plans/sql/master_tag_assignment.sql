WITH RECURSIVE
held AS MATERIALIZED (
    SELECT row_no, unnest(list_distinct(tags)) AS tag_id
    FROM (SELECT row_number() OVER () AS row_no, tags FROM read_posts WHERE NOT is_bot)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY tag_id) AS n FROM held),
links AS MATERIALIZED (
    SELECT a.tag_id, b.tag_id AS linked_id
    FROM sized AS a JOIN sized AS b ON a.row_no = b.row_no AND a.tag_id <> b.tag_id
    GROUP BY a.tag_id, b.tag_id, a.n, b.n
    HAVING 10 * count(*) >= a.n + b.n - count(*)
),
reached (tag_id, master_tag_id, hops) USING KEY (tag_id) AS (
    SELECT tag_id, tag_id, 0::BIGINT FROM master_tags
    UNION ALL
    SELECT linked_id, min(master_tag_id), min(hops) + 1
    FROM reached JOIN links USING (tag_id)
    WHERE linked_id NOT IN (SELECT tag_id FROM recurring.reached)
    GROUP BY linked_id
)
SELECT tag_id, master_tag_id, hops
FROM tag_names LEFT JOIN reached USING (tag_id)
