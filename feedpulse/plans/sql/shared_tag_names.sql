WITH used AS (
    SELECT tag_id, tag_name, count(points) AS n_posts
    FROM tag_names LEFT JOIN post_tags USING (tag_id)
    GROUP BY ALL
)
SELECT this.*, count(*) AS n_ids, sum(other.n_posts)::BIGINT AS n_name_posts,
       first(other.tag_id ORDER BY other.n_posts DESC, other.tag_id) AS preferred_tag_id
FROM used AS this JOIN used AS other ON this.tag_name = other.tag_name
GROUP BY this.tag_id, this.tag_name, this.n_posts
HAVING count(*) > 1
