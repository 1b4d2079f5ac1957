SELECT toc_id, arg_max(company_name, line_no) AS company_name FROM operator_rows GROUP BY toc_id
