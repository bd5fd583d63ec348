SELECT file_name, record_no, entity, raw_text, reason FROM parsed_records WHERE reason IS NOT NULL
