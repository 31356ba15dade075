WITH prof AS (
  SELECT f.faculty_id, f.user_id,
    {'faculty_id': f.faculty_id, 'first_name': f.first_name, 'last_name': f.last_name, 'email': f.email, 'phone': f.phone,
     'designation': f.designation, 'join_date': f.join_date, 'dept_name': d.dept_name, 'dept_id': d.dept_id} AS faculty
  FROM faculty f JOIN department d ON f.dept_id = d.dept_id),
tch AS (
  SELECT t.faculty_id,
    list({'course_id': c.course_id, 'course_name': c.course_name, 'section': t.section, 'semester': t.semester, 'year': t.year}
         ORDER BY c.course_id ASC NULLS FIRST, c.course_name ASC NULLS FIRST, t.section ASC NULLS FIRST,
                  t.semester ASC NULLS FIRST, t.year ASC NULLS FIRST) AS teaches
  FROM teaches t JOIN courses c ON t.course_id = c.course_id WHERE t.faculty_id IS NOT NULL GROUP BY t.faculty_id)
SELECT p.faculty_id, p.user_id, p.faculty, coalesce(t.teaches, []) AS teaches
FROM prof p LEFT JOIN tch t ON t.faculty_id = p.faculty_id
