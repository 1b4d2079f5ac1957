SELECT toc_id, CAST(count(*) AS INTEGER) AS lines, list(company_name ORDER BY line_no) AS names,
       arg_max(company_name, line_no) AS kept_name
FROM operator_rows GROUP BY toc_id HAVING count(*) >= 2
