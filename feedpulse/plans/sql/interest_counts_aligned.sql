SELECT tag_id,
       nullif(count(*) FILTER (audience = 'login'), 0) AS login_count,
       nullif(count(*) FILTER (audience = 'anonymous'), 0) AS anonymous_count,
       login_count + anonymous_count AS n_users,
       count(*) AS n_users_filled
FROM interest_tags
WHERE audience IN ('login', 'anonymous')
GROUP BY tag_id
