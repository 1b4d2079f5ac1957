SELECT arg_max(company_name, line_no) AS company_name, arg_max(business_code, line_no) AS business_code,
       toc_id, arg_max(atoc_code, line_no) AS atoc_code
FROM operator_rows GROUP BY toc_id
