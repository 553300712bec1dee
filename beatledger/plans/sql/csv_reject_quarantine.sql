SELECT file_name, line_no, verdict AS reason, line_text FROM judged_lines WHERE verdict <> 'ok'
