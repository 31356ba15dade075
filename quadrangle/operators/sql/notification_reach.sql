WITH profiles AS (
  SELECT user_id, dept_id FROM students UNION SELECT user_id, dept_id FROM faculty),
e AS (SELECT DISTINCT seq, ts, connection_id, kind, value FROM socket_events),
closed AS (SELECT connection_id, min((ts, seq)) AS shut FROM e WHERE kind = 'disconnect' GROUP BY connection_id),
live AS (SELECT e.*, c.shut FROM e LEFT JOIN closed c USING (connection_id) WHERE c.shut IS NULL OR (e.ts, e.seq) < c.shut),
joined AS (
  SELECT connection_id, ts, shut, value AS room FROM live WHERE kind = 'join_room' AND value IN ('student', 'faculty', 'admin')
  UNION ALL SELECT connection_id, ts, shut, 'all' FROM live WHERE kind = 'join_room' AND value IN ('student', 'faculty', 'admin')
  UNION ALL SELECT connection_id, ts, shut, 'user_' || value FROM live WHERE kind = 'join_user_room' AND value <> ''),
stay AS (SELECT connection_id, room, min(ts) AS since, any_value(shut[1]) AS until FROM joined GROUP BY connection_id, room),
seen AS (
  SELECT n.id, count(*) AS accounts FROM notifications n JOIN users u
    ON u.role <> '' AND (n.target = u.role OR n.target = 'all' OR n.target = 'user_' || u.user_id)
  WHERE n.dept_id IS NULL OR (u.user_id, n.dept_id) IN (SELECT (user_id, dept_id) FROM profiles WHERE user_id IS NOT NULL AND dept_id IS NOT NULL)
  GROUP BY n.id),
pushed AS (
  SELECT n.id, count(*) AS connections FROM notifications n JOIN stay s
    ON s.room = n.target AND s.since <= n.created_at AND (s.until IS NULL OR s.until > n.created_at)
  GROUP BY n.id)
SELECT n.id, n.target, coalesce(accounts, 0) AS accounts, coalesce(connections, 0) AS connections
FROM notifications n LEFT JOIN seen USING (id) LEFT JOIN pushed USING (id)
