WITH days AS (SELECT course_id, attd_date, count(*) AS marks FROM attendance
              WHERE course_id IS NOT NULL AND attd_date IS NOT NULL GROUP BY course_id, attd_date),
roster AS (SELECT DISTINCT course_id, student_id FROM enrollments WHERE student_id IN (SELECT student_id FROM students)),
marked AS (SELECT DISTINCT course_id, attd_date, student_id FROM attendance
           WHERE course_id IS NOT NULL AND attd_date IS NOT NULL AND student_id IS NOT NULL)
SELECT d.course_id, d.attd_date,
  CAST((SELECT count(*) FROM roster r WHERE r.course_id = d.course_id) AS BIGINT) AS roster_size,
  CAST(d.marks AS BIGINT) AS marks,
  CAST((SELECT count(*) FROM marked m WHERE m.course_id = d.course_id AND m.attd_date = d.attd_date) AS BIGINT) AS marked_students,
  CAST((SELECT count(*) FROM marked m JOIN roster r ON r.course_id = m.course_id AND r.student_id = m.student_id
        WHERE m.course_id = d.course_id AND m.attd_date = d.attd_date) AS BIGINT) AS enrolled_marked,
  CAST((SELECT count(*) FROM roster r WHERE r.course_id = d.course_id) AS BIGINT)
    - CAST((SELECT count(*) FROM marked m JOIN roster r ON r.course_id = m.course_id AND r.student_id = m.student_id
            WHERE m.course_id = d.course_id AND m.attd_date = d.attd_date) AS BIGINT) AS unmarked
FROM days d
