WITH
objects AS (
    SELECT *, count(*) OVER (PARTITION BY endpoint, list_key) AS n_all
    FROM (SELECT response_id, endpoint, list_key, unnest(elements) AS record FROM record_lists)
    JOIN (SELECT response_id, fetched_at FROM api_responses) USING (response_id)
    WHERE json_type(record) = 'OBJECT'
),
fields AS (
    SELECT *, json_type(record, '/' || field_name) AS kind
    FROM (SELECT *, unnest(json_keys(record)) AS field_name FROM objects)
)
SELECT endpoint, list_key, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS n_records, count(*) / max(n_all) AS share,
       min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at
FROM fields
GROUP BY 1, 2, 3, 4
