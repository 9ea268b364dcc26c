SELECT b.file_path, count(g.line_no) AS good_lines,
       count(*) FILTER (g.line_no IS NULL AND trim(line_text, ' ') <> '') AS bad_lines,
       count(*) FILTER (trim(line_text, ' ') = '') AS blank_lines,
       max(datetime_order_placed) AS last_placed
FROM order_bucket b LEFT JOIN good_lines g USING (file_path, line_no)
GROUP BY b.file_path
