SELECT DISTINCT u.user_id, u.role, p.dept_id
FROM users u LEFT JOIN (SELECT user_id, dept_id FROM students WHERE user_id IS NOT NULL
                        UNION SELECT user_id, dept_id FROM faculty WHERE user_id IS NOT NULL) p
ON p.user_id = u.user_id
