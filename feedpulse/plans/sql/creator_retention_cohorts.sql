WITH
weeks AS (
    SELECT user_id, date_trunc('week', published)::DATE AS week
    FROM creator_posts
    WHERE publish_ms >= 1000000000000
),
members AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM members GROUP BY cohort_week)
SELECT cohort_week, (week - cohort_week) // 7 AS weeks_later, count(DISTINCT user_id) AS n_creators,
       cohort_size, count(DISTINCT user_id) / cohort_size AS retention
FROM weeks JOIN members USING (user_id) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
