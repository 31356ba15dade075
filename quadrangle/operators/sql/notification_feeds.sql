WITH viewers AS (
  SELECT DISTINCT u.user_id, u.role, p.dept_id
  FROM users u LEFT JOIN (SELECT user_id, dept_id FROM students WHERE user_id IS NOT NULL
                          UNION SELECT user_id, dept_id FROM faculty WHERE user_id IS NOT NULL) p
  ON p.user_id = u.user_id),
vis AS (
  SELECT v.user_id, v.dept_id AS viewer_dept_id, n.*,
    row_number() OVER (PARTITION BY v.user_id, v.dept_id ORDER BY n.created_at DESC, n.id DESC) AS rank
  FROM viewers v JOIN notifications n
    ON (n.target = v.role OR n.target = 'all' OR n.target = 'user_' || CAST(v.user_id AS VARCHAR))
   AND (n.dept_id IS NULL OR n.dept_id = v.dept_id)
  WHERE v.role IS NOT NULL AND v.role <> '')
SELECT user_id, viewer_dept_id, CAST(rank AS INTEGER) AS rank, id, title, message, target, pdf_url, dept_id, is_read, created_at
FROM vis WHERE rank <= 20
