-- DuckDB definitions that the SQL statements of the named queries share.
WITH
bots AS (
    SELECT user_id FROM bot_accounts WHERE user_id IS NOT NULL
    UNION
    SELECT unnest([1, 78, 20849])
),
leavers AS (
    SELECT DISTINCT user_id FROM uninstalled_users WHERE user_id IS NOT NULL
),
master_tags AS (
    SELECT unnest([1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 147, 148, 159, 160, 161, 173, 174])::BIGINT AS tag_id
),
read_posts AS (
    SELECT *,
           epoch_ms(publish_ms) AS published,
           coalesce(user_id IN (FROM bots), false) AS is_bot,
           coalesce(view_count, 0) + 5 * coalesce(like_count, 0)
               + 10 * coalesce(share_count, 0) + 10 * coalesce(comment_count, 0) AS points,
           list_transform(
               json_extract_string(CASE WHEN json_valid(tags_json) THEN tags_json END, '$[*]'),
               lambda element: try_cast(trunc(try_cast(element AS DOUBLE)) AS BIGINT)
           ) AS tags
    FROM posts
),
creator_posts AS (
    FROM read_posts WHERE user_id IS NOT NULL AND NOT is_bot
),
post_tags AS (
    FROM (SELECT * EXCLUDE (tags), unnest(tags) AS tag_id FROM read_posts) WHERE tag_id IS NOT NULL
),
read_interests AS (
    SELECT audience,
           list_transform(
               string_split(tags_text, ','),
               lambda piece: try_cast(trunc(try_cast(trim(piece, '()[]{}''" ') AS DOUBLE)) AS BIGINT)
           ) AS tags
    FROM interests
),
interest_tags AS (
    FROM (SELECT audience, unnest(tags) AS tag_id FROM read_interests) WHERE tag_id IS NOT NULL
),
view_tags AS (
    FROM (SELECT video_id, epoch_ms(publish_ms) AS published, metric_count, unnest(tags) AS tag_id
          FROM daily_views)
    WHERE tag_id IS NOT NULL
),
viewed_videos AS (
    SELECT video_id,
           coalesce(sum(metric_count) FILTER (metric = 'VIEW'), 0)::BIGINT AS views,
           coalesce(sum(metric_count) FILTER (metric = 'LIKE'), 0)::BIGINT AS likes,
           coalesce(sum(metric_count) FILTER (metric = 'SHARE'), 0)::BIGINT AS shares,
           coalesce(sum(metric_count) FILTER (metric = 'DOWNLOAD'), 0)::BIGINT AS downloads,
           coalesce(sum(metric_count) FILTER (metric = 'WATCH_LATER'), 0)::BIGINT AS watch_later,
           views + 5 * likes + 10 * (shares + downloads + watch_later) AS engagement
    FROM video_metrics
    WHERE video_id IS NOT NULL
    GROUP BY video_id
    HAVING bool_or(metric = 'VIEW')
),
active_followers AS (
    FROM user_followers ANTI JOIN bots USING (user_id) ANTI JOIN leavers USING (user_id)
),
active_following AS (
    FROM user_following ANTI JOIN bots USING (user_id) ANTI JOIN leavers USING (user_id)
),
documents_landed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END AS document FROM api_responses
),
weekly_lists (metric, list_key) AS (
    VALUES ('VIEW', 'weeklyVideoView'), ('LIKE', 'weeklyVideoLike'), ('SHARE', 'weeklyVideoShare'),
           ('DOWNLOAD', 'weeklyVideoDownload'), ('WATCH_LATER', 'weeklyVideoWatchLater')
),
measured_responses AS (
    SELECT documents_landed.*,
           json_extract(document, '$.data.' || coalesce(list_key, 'list')) AS expected,
           CASE WHEN json_type(expected) = 'ARRAY' THEN json_array_length(expected)::BIGINT END AS n_records
    FROM documents_landed LEFT JOIN weekly_lists ON metric = endpoint
),
record_lists AS (
    SELECT response_id, endpoint, list_key,
           json_extract(json_extract(document, '$.data.' || list_key), '$[*]') AS elements
    FROM (SELECT *, unnest(json_keys(document, '$.data')) AS list_key FROM documents_landed)
),
-- Casting the raw JSON text keeps the quotes of a quoted number, which therefore gives null.
records AS (
    SELECT response_id, endpoint, list_key, record_no,
           try_cast((record -> 'videoId')::VARCHAR AS BIGINT) AS video_id,
           try_cast((record -> if(endpoint = 'uninstalls', 'id', 'userId'))::VARCHAR AS BIGINT) AS user_id,
           try_cast((record -> 'publishDate')::VARCHAR AS BIGINT) AS publish_ms,
           CASE WHEN json_type(record, 'title') = 'VARCHAR' THEN record ->> 'title' END AS title,
           CASE WHEN json_type(record, 'channelName') = 'VARCHAR' THEN record ->> 'channelName' END AS channel_name,
           CASE WHEN json_type(record, 'tags') = 'VARCHAR' THEN record ->> 'tags' END AS tags_json,
           CASE WHEN json_type(record, 'tags') = 'ARRAY' THEN list_transform(
               json_extract(record, '$.tags[*]'), lambda tag: try_cast(tag::VARCHAR AS BIGINT)
           ) END AS tags,
           try_cast((record -> 'count')::VARCHAR AS BIGINT) AS metric_count,
           try_cast((record -> 'viewCount')::VARCHAR AS BIGINT) AS view_count,
           try_cast((record -> 'likeCount')::VARCHAR AS BIGINT) AS like_count,
           try_cast((record -> 'shareCount')::VARCHAR AS BIGINT) AS share_count,
           try_cast((record -> 'commentCount')::VARCHAR AS BIGINT) AS comment_count,
           try_cast((record -> 'followers')::VARCHAR AS BIGINT) AS follower_count,
           try_cast((record -> 'following')::VARCHAR AS BIGINT) AS following_count
    FROM (
        SELECT response_id, endpoint, list_key,
               generate_subscripts(elements, 1) - 1 AS record_no, unnest(elements) AS record
        FROM record_lists
    )
),
listed_records AS (
    FROM records WHERE list_key = 'list'
),
csv_records AS (
    SELECT *,
           list_transform(
               regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda field: nullif(nullif(
                   if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), ''), 'NULL')
           ) AS fields,
           CASE WHEN regexp_full_match(fields[1], '[0-9]{1,18}') THEN try_cast(fields[1] AS BIGINT) END AS id
    FROM export_lines
),
exported_interests AS (
    SELECT line_id, replace(export_kind, '_interests', '') AS audience,
           list_filter(list_transform(
               string_split(fields[1], ','),
               lambda piece: try_cast(trunc(try_cast(trim(piece, '()[]{}''" ') AS DOUBLE)) AS BIGINT)
           ), lambda tag: tag IS NOT NULL) AS tags
    FROM csv_records
    WHERE export_kind IN ('login_interests', 'anonymous_interests') AND fields[1] IS NOT NULL
)
