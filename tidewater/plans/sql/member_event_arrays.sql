WITH e AS (SELECT member_id, NULLIF(lower(trim(event_name)), '') AS name FROM track_logs WHERE member_id IS NOT NULL),
n AS (SELECT member_id, coalesce(list_sort(list(DISTINCT name) FILTER (name IS NOT NULL)), []) AS names
      FROM e GROUP BY member_id)
SELECT member_id, names, len(names) AS n_names, list_contains(names, 'pay_success') AS has_pay,
       list_filter(names, lambda x: length(x) > 5) AS long_names, list_transform(names, lambda x: upper(x)) AS names_upper
FROM n
