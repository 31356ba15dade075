SELECT attd_id, status,
  CASE WHEN upper(status) = 'P' THEN 'Present' ELSE 'Absent' END AS label2,
  CASE WHEN upper(status) = 'P' THEN 'Present' WHEN upper(status) = 'A' THEN 'Abscent' ELSE ' ' END AS label3
FROM attendance
