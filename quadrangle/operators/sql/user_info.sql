SELECT user_id, username, role FROM users ORDER BY user_id
