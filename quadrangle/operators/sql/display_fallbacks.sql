SELECT id, CASE WHEN target IS NULL OR target = '' THEN 'students' ELSE target END AS target_label FROM notifications
