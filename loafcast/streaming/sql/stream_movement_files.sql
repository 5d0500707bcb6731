SELECT
    file_name,
    kind,
    count(*) FILTER (status = 'ok') AS ok_lines,
    count(*) FILTER (status <> 'ok') AS rejected_lines,
    coalesce(sum(quantity) FILTER (status = 'ok'), 0) AS quantity,
    min(date) FILTER (status = 'ok') AS first_date,
    max(date) FILTER (status = 'ok') AS last_date
FROM read_movement_files
GROUP BY file_name, kind
