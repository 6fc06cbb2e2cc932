SELECT folder, file_name, record_no, len(names)::INT AS fields_expected, len(fields)::INT AS fields_found, raw_text
FROM csv_bodies
WHERE NOT fits
