WITH viewers AS (
  SELECT DISTINCT u.user_id, u.role, p.dept_id
  FROM users u LEFT JOIN (SELECT user_id, dept_id FROM students WHERE user_id IS NOT NULL
                          UNION SELECT user_id, dept_id FROM faculty WHERE user_id IS NOT NULL) p
  ON p.user_id = u.user_id),
c AS (
  SELECT v.user_id, v.dept_id AS viewer_dept_id, CAST(count(n.id) AS BIGINT) AS count
  FROM viewers v LEFT JOIN notifications n
    ON v.role IS NOT NULL AND v.role <> '' AND NOT n.is_read
   AND (n.target = v.role OR n.target = 'all' OR n.target = 'user_' || CAST(v.user_id AS VARCHAR))
   AND (n.dept_id IS NULL OR n.dept_id = v.dept_id)
  GROUP BY v.user_id, v.dept_id)
SELECT user_id, viewer_dept_id, count,
  CASE WHEN count = 0 THEN NULL WHEN count <= 9 THEN CAST(count AS VARCHAR) ELSE '9+' END AS badge
FROM c
