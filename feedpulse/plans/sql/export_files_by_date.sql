WITH labelled AS (SELECT *, split_part(file_name, '/', 1) AS label FROM export_lines)
SELECT export_kind,
       CASE WHEN regexp_full_match(label, '\d\d-\d\d-\d{4}') THEN try_strptime(label, '%d-%m-%Y')
            WHEN regexp_full_match(label, '\d{4}-\d\d-\d\d') THEN try_strptime(label, '%Y-%m-%d')
       END::DATE AS export_date,
       count(DISTINCT file_name) AS n_files,
       count(*) AS n_lines,
       count(*) FILTER (line_text = '') AS n_blank_lines
FROM labelled
GROUP BY ALL
