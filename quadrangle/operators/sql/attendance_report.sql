SELECT a.attd_id, a.attd_date, a.student_id, s.first_name || ' ' || s.last_name AS student_name, a.course_id,
  CASE WHEN upper(a.status) = 'P' THEN 'Present' WHEN upper(a.status) = 'A' THEN 'Abscent' ELSE ' ' END AS att
FROM attendance a JOIN students s ON a.student_id = s.student_id ORDER BY a.attd_date, a.student_id
