SELECT student_id, course_id, attd_date, CAST(count(*) AS BIGINT) AS marks,
  coalesce(list_sort(list_distinct(list(status) FILTER (WHERE status IS NOT NULL))), []) AS statuses, min(attd_id) AS first_attd_id
FROM attendance WHERE student_id IS NOT NULL AND course_id IS NOT NULL AND attd_date IS NOT NULL
GROUP BY student_id, course_id, attd_date HAVING count(*) > 1
