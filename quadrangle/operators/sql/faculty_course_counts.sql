SELECT f.faculty_id, CAST((SELECT count(*) FROM teaches t JOIN courses c ON t.course_id = c.course_id
   WHERE t.faculty_id = f.faculty_id) AS BIGINT) AS course_count
FROM faculty f JOIN department d ON f.dept_id = d.dept_id
