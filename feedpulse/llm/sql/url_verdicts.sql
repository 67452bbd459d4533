-- Each page's host, path and deciding rule.
WITH located AS (
    SELECT page_id, if(contains(url, '://'), url[strpos(url, '://') + 3:], '') AS rest,
        regexp_extract(rest, '^[^/?#]*') AS written_host,
        translate(written_host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(rest[len(written_host) + 1:], '^[^?#]*') AS path
    FROM pages
), rules (rule_host, rule_path) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
)
SELECT page_id, host, path, (
    SELECT arg_max(rule_host || rule_path, len(rule_host || rule_path))
    FROM rules
    WHERE ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
) AS rule
FROM located
