WITH uses AS (
    FROM post_tags WHERE NOT is_bot AND published BETWEEN '2018-11-26' AND '2018-11-27'
)
SELECT tag_id, tag_name,
       count(published) AS n_posts,
       coalesce(sum(view_count), 0)::BIGINT AS views,
       coalesce(sum(like_count), 0)::BIGINT AS likes,
       coalesce(sum(share_count), 0)::BIGINT AS shares,
       coalesce(sum(comment_count), 0)::BIGINT AS comments,
       views + 5 * likes + 10 * shares + 10 * comments AS engagement
FROM tag_names LEFT JOIN uses USING (tag_id)
GROUP BY tag_id, tag_name
ORDER BY tag_id
