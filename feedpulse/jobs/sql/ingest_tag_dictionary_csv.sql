SELECT line_id, id AS tag_id, fields[2] AS tag_name
FROM csv_records
WHERE export_kind = 'tag_names' AND line_no <> 1 AND id IS NOT NULL
