WITH
feeds AS (FROM records JOIN weekly_lists USING (list_key) WHERE video_id IS NOT NULL),
described AS (
    FROM feeds WHERE metric = 'VIEW'
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY publish_ms DESC, title DESC, channel_name DESC) = 1
),
scores AS (
    SELECT video_id, coalesce(sum(metric_count) FILTER (metric = 'VIEW'), 0) AS views,
           coalesce(sum(metric_count * CASE metric WHEN 'VIEW' THEN 1 WHEN 'LIKE' THEN 5 ELSE 10 END), 0) AS points
    FROM feeds GROUP BY video_id
),
viewed AS (
    SELECT unnest(tags) AS tag_id, metric_count
    FROM records
    WHERE list_key = 'dailyVideoView' AND video_id IS NOT NULL AND metric_count IS NOT NULL
      AND epoch_ms(publish_ms) >= '2018-11-21' AND epoch_ms(publish_ms) < '2018-11-27'
),
chosen AS (
    SELECT tag_id, CASE WHEN count(DISTINCT audience) = 2 THEN count(*) END AS n_users
    FROM (SELECT audience, unnest(tags) AS tag_id FROM exported_interests) GROUP BY tag_id
),
current_posts AS (
    FROM (
        FROM posts
        UNION ALL
        SELECT video_id, user_id, publish_ms, tags_json, view_count, like_count, share_count, comment_count, fetched_at
        FROM listed_records JOIN api_responses USING (response_id, endpoint) WHERE endpoint = 'posts'
    )
    WHERE video_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY video_id
        ORDER BY fetched_at DESC, view_count DESC, like_count DESC, share_count DESC, comment_count DESC,
                 user_id DESC, publish_ms DESC, tags_json DESC
    ) = 1
),
day_posts AS (
    FROM current_posts ANTI JOIN bots USING (user_id)
    WHERE epoch_ms(publish_ms) BETWEEN '2018-11-26' AND '2018-11-27'
),
day_tags AS (
    SELECT try_cast(trunc(try_cast(unnest(
               json_extract_string(CASE WHEN json_valid(tags_json) THEN tags_json END, '$[*]')
           ) AS DOUBLE)) AS BIGINT) AS id,
           coalesce(view_count, 0) + 5 * coalesce(like_count, 0)
               + 10 * coalesce(share_count, 0) + 10 * coalesce(comment_count, 0) AS points
    FROM day_posts
),
leaderboard AS (
    SELECT user_id AS id, count(*) AS n_posts FROM day_posts WHERE user_id IS NOT NULL
    GROUP BY user_id ORDER BY n_posts DESC, user_id OFFSET 1
),
names AS (
    FROM (
        SELECT export_kind, id, line_id, fields[2] AS name FROM csv_records
        WHERE id IS NOT NULL AND (export_kind = 'user_names' OR line_no != 1)
        UNION ALL SELECT 'user_names', user_id, NULL, first_name FROM user_names
        UNION ALL SELECT 'tag_names', tag_id, NULL, tag_name FROM tag_names
    )
    QUALIFY row_number() OVER (PARTITION BY export_kind, id ORDER BY line_id DESC) = 1
),
audience AS (
    SELECT coalesce(max(follower_count) FILTER (is_newer), max(follower_count)) AS n
    FROM (
        SELECT user_id, follower_count, false AS is_newer FROM user_followers
        UNION ALL SELECT user_id, follower_count, true FROM listed_records WHERE endpoint = 'followers'
    )
    ANTI JOIN bots USING (user_id)
    ANTI JOIN leavers USING (user_id)
    ANTI JOIN (SELECT user_id FROM listed_records WHERE endpoint = 'uninstalls') USING (user_id)
    WHERE user_id IS NOT NULL
    GROUP BY user_id
),
written (report, item_id, label, amount, total) AS (
    SELECT 'video_performance', video_id, if(channel_name = 'house', 'image', 'video'), views, points
    FROM described JOIN scores USING (video_id)
    WHERE epoch_ms(publish_ms) BETWEEN '2018-11-24' AND '2018-11-27'
    UNION ALL
    SELECT 'tag_view_rates', tag_id, NULL, n_users, sum(metric_count)
    FROM viewed JOIN master_tags USING (tag_id) JOIN chosen USING (tag_id) GROUP BY tag_id, n_users
    UNION ALL
    SELECT 'tag_performance', id, name, count(points), coalesce(sum(points), 0)
    FROM names LEFT JOIN day_tags USING (id) WHERE export_kind = 'tag_names' GROUP BY id, name
    UNION ALL
    SELECT 'top_creators_window', id, name, n_posts, NULL
    FROM leaderboard LEFT JOIN (FROM names WHERE export_kind = 'user_names') USING (id)
    UNION ALL
    SELECT 'follower_histogram', lo, format('({}, {}]', lo, hi),
           (SELECT count(*) FROM audience WHERE n > lo AND n <= hi), NULL
    FROM (VALUES (0, 10), (10, 20), (20, 50), (50, 100), (100, 500), (500, 1000), (1000, 2000)) AS bins (lo, hi)
)
SELECT report, item_id, nullif(label, '') AS label, amount::BIGINT AS amount, total::BIGINT AS total
FROM written
