-- Viewers with at least two distinct account rows.
WITH d AS (SELECT DISTINCT * FROM viewers),
r AS (SELECT user_id, count(*) AS n_rows FROM viewers GROUP BY user_id),
v AS (SELECT user_id, count(*) AS variants FROM d GROUP BY user_id),
g AS (SELECT user_id, list_sort(list(DISTINCT gender) FILTER (WHERE gender IS NOT NULL)) AS genders FROM viewers GROUP BY user_id)
SELECT r.user_id, r.n_rows AS "rows", v.variants, coalesce(g.genders, []) AS genders
FROM r JOIN v USING (user_id) JOIN g USING (user_id) WHERE v.variants >= 2
