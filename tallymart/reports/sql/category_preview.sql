SELECT * FROM stg_translation
ORDER BY ALL
LIMIT 5
