SELECT count(*) AS total_posts,
       count(*) FILTER (NOT is_bot) AS organic_posts,
       count(*) FILTER (is_bot) AS seeded_posts
FROM read_posts
WHERE published BETWEEN '2018-11-26' AND '2018-11-27'
