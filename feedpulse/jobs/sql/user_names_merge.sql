WITH exported AS (
    SELECT id, fields[2] AS new_first, fields[3] AS new_last
    FROM csv_records
    WHERE export_kind = 'user_names' AND id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY id)
)
SELECT coalesce(user_id, id) AS user_id,
       if(id IS NULL, stored.first_name, new_first) AS first_name,
       if(id IS NULL, stored.last_name, new_last) AS last_name,
       CASE WHEN stored.user_id IS NULL THEN 'inserted'
            WHEN id IS NULL THEN 'unchanged'
            WHEN stored.first_name IS DISTINCT FROM new_first THEN 'updated'
            WHEN stored.last_name IS DISTINCT FROM new_last THEN 'updated'
            ELSE 'unchanged' END AS action
FROM user_names AS stored FULL JOIN exported ON user_id = id
