-- Every archive line split at each '|', with its trading day.  Reference for scan_trade_archives.
SELECT file_name, line_no,
       try_strptime(regexp_extract(file_name, '[0-9]{8}', 0), '%Y%m%d')::DATE AS trade_date,
       string_split(coalesce(line, ''), '|') AS fields,
       len(string_split(coalesce(line, ''), '|'))::INTEGER AS n_fields
FROM taq_lines
