WITH weekly AS (
    SELECT tag_id, date_trunc('week', published)::DATE AS week_start,
           count(*) AS n_posts, sum(points)::BIGINT AS engagement
    FROM post_tags JOIN tag_names USING (tag_id)
    WHERE NOT is_bot AND published IS NOT NULL
    GROUP BY ALL
)
SELECT this.*,
       coalesce(prior.engagement, 0) AS previous_engagement,
       (this.engagement - prior.engagement) / nullif(prior.engagement, 0) AS growth
FROM weekly AS this
LEFT JOIN weekly AS prior ON prior.tag_id = this.tag_id AND prior.week_start = this.week_start - 7
