SELECT student_id, course_id,
  CAST(count(CASE WHEN upper(status) = 'P' THEN 1 END) AS BIGINT) AS present_days,
  CAST(count(*) AS BIGINT) AS total_days
FROM attendance
WHERE student_id IS NOT NULL AND attd_date >= DATE '2025-03-01' AND attd_date < DATE '2025-04-01'
GROUP BY student_id, course_id
