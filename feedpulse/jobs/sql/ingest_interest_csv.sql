SELECT line_id, audience, to_json(tags)::VARCHAR AS tags, len(exported_interests.tags) AS n_tags
FROM exported_interests
