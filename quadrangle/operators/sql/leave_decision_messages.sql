SELECT l.leave_id, 'Leave Request ' || l.status AS title,
  'Hi ' || coalesce(f.first_name, 'null') || ', your leave request has been ' || lower(l.status) || ' by the admin.' AS message,
  'user_' || coalesce(CAST(f.user_id AS VARCHAR), 'null') AS target
FROM faculty_leave l JOIN faculty f ON l.faculty_id = f.faculty_id
WHERE l.status IN ('Approved', 'Rejected')
