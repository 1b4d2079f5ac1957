SELECT canx_reason_code, arg_max(canx_reason, line_no) AS canx_reason,
       arg_max(canx_abbrev, line_no) AS canx_abbrev
FROM reason_rows GROUP BY canx_reason_code
