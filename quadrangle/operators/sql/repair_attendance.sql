WITH s AS (
  SELECT a.id, coalesce((SELECT max(t.student_id) FROM students t WHERE t.student_id = a.id),
      (SELECT CASE WHEN count(*) = 1 THEN max(t.student_id) END FROM students t WHERE lower(t.student_id) = lower(a.id))) AS known
  FROM (SELECT DISTINCT student_id AS id FROM attendance) a),
c AS (
  SELECT a.id, coalesce((SELECT max(t.course_id) FROM courses t WHERE t.course_id = a.id),
      (SELECT CASE WHEN count(*) = 1 THEN max(t.course_id) END FROM courses t WHERE lower(t.course_id) = lower(a.id))) AS known
  FROM (SELECT DISTINCT course_id AS id FROM attendance) a),
m AS (
  SELECT a.attd_id, s.known AS student_id, c.known AS course_id, a.attd_date, a.status
  FROM attendance a LEFT JOIN s ON s.id = a.student_id LEFT JOIN c ON c.id = a.course_id
  WHERE (a.student_id IS NULL OR s.known IS NOT NULL) AND (a.course_id IS NULL OR c.known IS NOT NULL))
SELECT * FROM m
QUALIFY student_id IS NULL OR course_id IS NULL OR attd_date IS NULL
  OR attd_id = min(attd_id) OVER (PARTITION BY student_id, course_id, attd_date)
