SELECT student_id, course_id, percentage,
  CASE WHEN percentage >= 90 THEN 'green' WHEN percentage >= 75 THEN 'orange' ELSE 'red' END AS band
FROM (SELECT student_id, course_id,
        CASE WHEN t > 0 THEN round(CAST(p AS DOUBLE) / t * 100 * 100) / 100 ELSE 0.0 END AS percentage
      FROM (SELECT student_id, course_id, count(CASE WHEN upper(status) = 'P' THEN 1 END) AS p, count(*) AS t
            FROM attendance WHERE student_id IS NOT NULL GROUP BY student_id, course_id))
