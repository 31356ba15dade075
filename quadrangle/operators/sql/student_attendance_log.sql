SELECT attd_id, student_id, attd_date, course_id,
  CASE WHEN upper(status) = 'P' THEN 'Present' ELSE 'Absent' END AS status
FROM attendance WHERE student_id IS NOT NULL
