-- Archive lines without the two highest-numbered lines of each file.  Reference for drop_trailer_rows.
SELECT file_name, line_no, line FROM taq_lines
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no DESC) > 2
