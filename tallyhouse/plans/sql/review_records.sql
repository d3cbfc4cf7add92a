-- Each token is a field with the comma or line end that follows it.
WITH tokens AS (
    SELECT file_id, received_at, unnest(parts) AS token, generate_subscripts(parts, 1) AS place
    FROM (
        SELECT *,
            regexp_extract_all(ltrim(content, chr(65279)) || chr(10), '("([^"]|"")*"|[^,\r\n]*)(,|\r?\n)') AS parts
        FROM review_files
    )
), lines AS (
    SELECT *, regexp_replace(token, '(,|\r?\n)$', '') AS written,
        count(*) FILTER (ends_with(token, chr(10)))
            OVER (PARTITION BY file_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
    FROM tokens
), cells AS (
    SELECT file_id, received_at, line,
        row_number() OVER (PARTITION BY file_id, line ORDER BY place) AS position,
        if(starts_with(written, '"'), replace(written[2:-2], '""', '"'), written) AS field
    FROM lines
    QUALIFY written <> '' OR count(*) OVER (PARTITION BY file_id, line) > 1
), marked AS (
    SELECT *, line = min(line) OVER (PARTITION BY file_id) AS in_header FROM cells
), named AS (
    SELECT c.file_id, c.received_at, c.line, h.field AS heading,
        if(c.field IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None'), NULL, c.field) AS field
    FROM marked c LEFT JOIN (FROM marked WHERE in_header) h USING (file_id, position)
    WHERE NOT c.in_header
)
SELECT file_id, received_at, line,
    max(field) FILTER (heading = 'review_id') AS review_id,
    max(field) FILTER (heading = 'order_id') AS order_id,
    try_cast(max(field) FILTER (heading = 'review_score') AS DOUBLE) AS review_score,
    max(field) FILTER (heading = 'review_comment_message') AS review_comment_message,
    max(field) FILTER (heading = 'review_creation_date') AS review_creation_date
FROM named
GROUP BY file_id, received_at, line
HAVING count(heading) = count(*)
