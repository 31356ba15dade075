SELECT attd_id, attd_date, attd_date >= DATE '2025-03-01' AND attd_date < DATE '2025-04-01' AS in_month FROM attendance
