SELECT user_id,
       max(follower_count) FILTER (endpoint = 'followers') AS follower_count,
       max(following_count) FILTER (endpoint = 'following') AS following_count,
       bool_or(endpoint = 'uninstalls') AS uninstalled,
       count(*) AS n_records
FROM listed_records
WHERE endpoint IN ('followers', 'following', 'uninstalls') AND user_id IS NOT NULL
GROUP BY user_id
