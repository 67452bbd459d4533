WITH RECURSIVE
baskets AS MATERIALIZED (
    SELECT list_sort(list_distinct(tags)) AS held, count(*) AS n
    FROM read_interests
    WHERE list_count(tags) > 0
    GROUP BY ALL
),
frequent (chosen, n_baskets) AS (
    SELECT []::BIGINT[], 0::BIGINT
    UNION ALL
    SELECT list_append(chosen, tag), sum(n)::BIGINT
    FROM (SELECT chosen, unnest(held) AS tag, n FROM frequent JOIN baskets ON list_has_all(held, chosen))
    WHERE coalesce(tag > chosen[-1], true)
    GROUP BY chosen, tag
    HAVING 100 * sum(n) >= (SELECT sum(n) FROM baskets)
)
SELECT array_to_string(chosen, ',') AS tag_set, len(chosen) AS n_tags, n_baskets,
       n_baskets / (SELECT sum(n) FROM baskets) AS support
FROM frequent
WHERE len(chosen) > 0
