WITH uses AS (
    FROM post_tags WHERE NOT is_bot AND published BETWEEN '2018-11-26' AND '2018-11-27'
)
SELECT tag_id, tag_name, published IS NOT NULL AS has_post,
       video_id, user_id, view_count, like_count, share_count, comment_count
FROM tag_names LEFT JOIN uses USING (tag_id)
