-- uses: quote_file_lines
-- Quote-file lines set aside as malformed: past the preamble, not blank, but
-- without a yyyy-MM-dd date before the first comma or with a value that is
-- neither empty, 'null' nor a number.
SELECT file_name, line_no, line FROM quote_file_lines WHERE status = 'malformed'
