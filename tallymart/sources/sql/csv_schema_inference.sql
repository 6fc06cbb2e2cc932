WITH declared AS (
    SELECT *, unnest(range(len(names)))::INT AS position, unnest(raw_names) AS raw_name, unnest(names) AS column_name
    FROM csv_headers
),
observed AS (
    SELECT folder, file_name, unnest(range(len(fields)))::INT AS position, nullif(unnest(fields), '') AS value
    FROM csv_bodies
    WHERE fits
)
SELECT
    folder,
    file_name,
    position,
    raw_name,
    column_name,
    len([name FOR name IN names IF lower(name) = lower(column_name)]) > 1 AS name_clash,
    count(value) AS filled_values,
    CASE
        WHEN bool_and(value SIMILAR TO '[+-]?\d+') THEN 'integer'
        WHEN bool_and(value SIMILAR TO '[+-]?\d+(\.\d+)?') THEN 'real'
        ELSE 'text'
    END AS inferred_type
FROM declared
LEFT JOIN observed USING (folder, file_name, position)
GROUP BY ALL
