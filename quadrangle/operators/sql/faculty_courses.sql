SELECT t.faculty_id, c.course_id, c.course_name, t.section, t.semester, t.year
FROM teaches t JOIN courses c ON t.course_id = c.course_id
