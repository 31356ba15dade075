SELECT id, strftime(timezone('UTC', created_at), '%d %b %Y') AS day_text,
  CAST(day(timezone('UTC', created_at)) AS VARCHAR) || ' ' || strftime(timezone('UTC', created_at), '%b') AS short_text
FROM notifications
