WITH
days AS (FROM generate_series(TIMESTAMP '2018-10-01', TIMESTAMP '2018-11-29', INTERVAL 1 DAY) AS d (opening)),
uses AS (
    FROM days JOIN post_tags ON published BETWEEN opening AND opening + INTERVAL 1 DAY WHERE NOT is_bot
),
wanted AS (SELECT unnest((SELECT list(opening) FROM days)) AS opening, * FROM tag_names)
SELECT opening::DATE AS report_date, tag_id, tag_name,
       count(published) AS n_posts,
       coalesce(sum(view_count), 0)::BIGINT AS views,
       coalesce(sum(like_count), 0)::BIGINT AS likes,
       coalesce(sum(share_count), 0)::BIGINT AS shares,
       coalesce(sum(comment_count), 0)::BIGINT AS comments,
       views + 5 * likes + 10 * shares + 10 * comments AS engagement
FROM wanted LEFT JOIN uses USING (opening, tag_id)
GROUP BY opening, tag_id, tag_name
