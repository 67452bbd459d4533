SELECT count(*) AS n_users
FROM (
    SELECT user_id FROM creator_posts WHERE published BETWEEN '2018-11-26' AND '2018-11-27'
    EXCEPT
    SELECT user_id FROM creator_posts WHERE published BETWEEN '2018-10-28' AND '2018-11-26'
)
