SELECT l.leave_id, l.faculty_id, f.first_name, f.last_name, l.from_date, l.to_date, l.reason, l.status, l.applied_on
FROM faculty_leave l JOIN faculty f ON l.faculty_id = f.faculty_id
ORDER BY l.applied_on DESC NULLS LAST, l.leave_id DESC
