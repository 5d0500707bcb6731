WITH lines AS (
    SELECT DISTINCT file_name, line_no, kind, regexp_replace(raw_line, '\r$', '') AS line FROM movement_feed
),
cut AS (
    SELECT *, [CASE WHEN part NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN') THEN part END
        FOR part IN string_split(line, '|')] AS field
    FROM lines
    WHERE line <> ''
)
SELECT
    file_name,
    line_no,
    kind,
    field[1] AS customer_id,
    field[2] AS delivery_point_id,
    CASE WHEN regexp_matches(field[3], '^(19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}($|[ T])')
        THEN TRY_CAST(field[3][:10] AS DATE) END AS date,
    field[4] AS product_id,
    CASE WHEN regexp_full_match(field[5], '[+-]?[0-9]{1,15}(\.[0-9]+)?') THEN field[5]::DOUBLE END AS quantity,
    CASE
        WHEN regexp_matches(line, '^([^|]*\|){5}.', 's') THEN 'extra_fields'
        WHEN list_count(field[:5]) < 5 THEN 'missing_field'
        WHEN quantity IS NULL THEN 'bad_quantity'
        WHEN date IS NULL THEN 'bad_date'
        ELSE 'ok'
    END AS status
FROM cut
