WITH RECURSIVE
uses AS MATERIALIZED (
    SELECT user_id, tag_id,
           count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS share_of_user,
           count(*) / sum(count(*)) OVER (PARTITION BY tag_id) AS share_of_tag
    FROM post_tags
    WHERE user_id IS NOT NULL AND NOT is_bot
    GROUP BY user_id, tag_id
),
tag_scores (pass, tag_id, master_tag_id, score) AS (
    SELECT 1, tag_id, tag_id, 1::DOUBLE FROM master_tags
    UNION ALL
    FROM (
        SELECT pass + 1 AS pass, tag_id, master_tag_id, score FROM tag_scores JOIN master_tags USING (tag_id)
        UNION ALL
        SELECT pass + 1, tag_id, master_tag_id, sum(score * share_of_tag)
        FROM (
            SELECT pass, user_id, master_tag_id, sum(score * share_of_user) AS score
            FROM uses JOIN tag_scores USING (tag_id)
            GROUP BY ALL
        ) JOIN uses USING (user_id) ANTI JOIN master_tags USING (tag_id)
        GROUP BY ALL
    )
    WHERE pass <= 5
)
SELECT user_id, master_tag_id, sum(score * share_of_user) AS affinity
FROM uses JOIN tag_scores USING (tag_id)
WHERE pass = 5
GROUP BY ALL
