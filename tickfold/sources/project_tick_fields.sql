-- Time, symbol, volume and price text of long-enough archive lines.  Reference for project_tick_fields.
SELECT file_name, line_no, f[1] AS time_text, f[3] AS ticker, f[5] AS volume_text, f[6] AS price_text
FROM (SELECT file_name, line_no, string_split(coalesce(line, ''), '|') AS f FROM taq_lines)
WHERE len(f) >= 6
