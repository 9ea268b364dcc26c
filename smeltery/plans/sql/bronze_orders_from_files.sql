SELECT b.file_path, b.line_no, run_tag, g.line_no IS NOT NULL AS is_good,
       g.* EXCLUDE (file_path, line_no)
FROM order_bucket b LEFT JOIN good_lines g USING (file_path, line_no)
WHERE trim(line_text, ' ') <> ''
