WITH {clean_events},
q AS (SELECT log_id, CASE WHEN contains(page_url, '?')
                          THEN string_split(substr(page_url, strpos(page_url, '?') + 1), '&') END AS parts FROM ev),
p AS (SELECT log_id, unnest(range(len(parts))) AS pos, unnest(parts) AS part FROM q WHERE parts IS NOT NULL)
SELECT log_id, pos, CASE WHEN contains(part, '=') THEN substr(part, 1, strpos(part, '=') - 1) ELSE part END AS param,
       CASE WHEN contains(part, '=') THEN substr(part, strpos(part, '=') + 1) END AS value
FROM p
UNION ALL SELECT log_id, NULL, NULL, NULL FROM q WHERE parts IS NULL
