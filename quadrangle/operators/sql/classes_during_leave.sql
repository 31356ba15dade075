WITH days AS (SELECT DISTINCT course_id, attd_date FROM attendance WHERE course_id IS NOT NULL AND attd_date IS NOT NULL),
pairs AS (SELECT DISTINCT faculty_id, course_id FROM teaches)
SELECT l.leave_id, d.course_id, d.attd_date, l.faculty_id,
  (SELECT first_name || ' ' || last_name FROM faculty f WHERE f.faculty_id = l.faculty_id) AS faculty_name,
  (SELECT count(*) FROM pairs o WHERE o.course_id = d.course_id AND o.faculty_id <> l.faculty_id
     AND o.faculty_id IN (SELECT faculty_id FROM faculty)
     AND NOT EXISTS (SELECT 1 FROM faculty_leave a WHERE a.faculty_id = o.faculty_id AND a.status = 'Approved'
                     AND d.attd_date >= a.from_date AND d.attd_date <= a.to_date)) AS colleagues
FROM faculty_leave l JOIN pairs p ON p.faculty_id = l.faculty_id JOIN days d ON d.course_id = p.course_id
WHERE l.status = 'Approved' AND d.attd_date >= l.from_date AND d.attd_date <= l.to_date
