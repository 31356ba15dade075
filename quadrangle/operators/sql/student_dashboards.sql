WITH prof AS (
  SELECT s.student_id, s.user_id,
    {'student_id': s.student_id, 'first_name': s.first_name, 'last_name': s.last_name, 'email': s.email,
     'phone': s.phone, 'dob': s.dob, 'dept_name': d.dept_name, 'dept_id': d.dept_id} AS student
  FROM students s JOIN department d ON s.dept_id = d.dept_id),
crs AS (
  SELECT e.student_id,
    list({'course_id': c.course_id, 'course_name': c.course_name, 'faculty_name': f.first_name || ' ' || f.last_name}
         ORDER BY c.course_id ASC NULLS FIRST, c.course_name ASC NULLS FIRST, f.first_name || ' ' || f.last_name ASC NULLS FIRST) AS courses
  FROM enrollments e JOIN courses c ON e.course_id = c.course_id JOIN teaches t ON t.course_id = c.course_id
  JOIN faculty f ON f.faculty_id = t.faculty_id GROUP BY e.student_id),
att AS (
  SELECT student_id,
    list({'attd_date': attd_date, 'course_id': course_id, 'status': CASE WHEN upper(status) = 'P' THEN 'Present' ELSE 'Absent' END}
         ORDER BY attd_date ASC NULLS FIRST, course_id ASC NULLS FIRST, CASE WHEN upper(status) = 'P' THEN 'Present' ELSE 'Absent' END ASC NULLS FIRST) AS attendance
  FROM attendance WHERE student_id IS NOT NULL GROUP BY student_id)
SELECT p.student_id, p.user_id, p.student, coalesce(c.courses, []) AS courses, coalesce(a.attendance, []) AS attendance
FROM prof p LEFT JOIN crs c ON c.student_id = p.student_id LEFT JOIN att a ON a.student_id = p.student_id
