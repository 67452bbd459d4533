WITH
audited AS (
    SELECT unnest(['posts', 'bot_accounts', 'uninstalled_users', 'user_followers', 'user_following']) AS table_name
),
ids AS (
    SELECT 'posts' AS table_name, user_id FROM posts
    UNION ALL SELECT 'bot_accounts', user_id FROM bot_accounts
    UNION ALL SELECT 'uninstalled_users', user_id FROM uninstalled_users
    UNION ALL SELECT 'user_followers', user_id FROM user_followers
    UNION ALL SELECT 'user_following', user_id FROM user_following
),
counts AS (SELECT table_name, user_id, count(*) AS n FROM ids GROUP BY ALL)
SELECT table_name,
       coalesce(sum(n), 0)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (user_id IS NULL), 0)::BIGINT AS n_null_ids,
       count(user_id) AS n_users,
       count(user_id) FILTER (n > 1) AS n_repeated_users,
       count(user_id) FILTER (user_id NOT IN (SELECT user_id FROM user_names)) AS n_unknown_users,
       coalesce(max(n) FILTER (user_id IS NOT NULL), 0) AS max_rows_per_user
FROM audited LEFT JOIN counts USING (table_name)
GROUP BY table_name
