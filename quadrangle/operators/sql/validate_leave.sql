WITH r AS (SELECT DISTINCT ON (seq) seq, body FROM request_log WHERE route = 'POST /faculty/apply-leave' ORDER BY seq),
o AS (SELECT seq, body FROM r WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END),
f AS (SELECT seq,
        CASE WHEN json_type(body, '$.fromDate') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.fromDate'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN TRY_CAST(json_extract_string(body, '$.fromDate') AS DATE) END AS from_date,
        CASE WHEN json_type(body, '$.toDate') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.toDate'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN TRY_CAST(json_extract_string(body, '$.toDate') AS DATE) END AS to_date,
        CASE WHEN json_type(body, '$.reason') = 'VARCHAR'
             THEN regexp_replace(json_extract_string(body, '$.reason'), '^[\s\x{00A0}\x{FEFF}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{FEFF}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS reason
      FROM o)
SELECT seq, from_date, to_date, reason, from_date <= to_date AND reason <> '' AS valid
FROM f WHERE from_date IS NOT NULL AND to_date IS NOT NULL AND reason IS NOT NULL
