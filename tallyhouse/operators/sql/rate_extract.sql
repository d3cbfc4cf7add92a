-- Of the entities, this statement decodes only the no-break space.
WITH tokens AS (
    SELECT page_id, unnest(parts) AS token, generate_subscripts(parts, 1) AS place
    FROM (
        SELECT page_id, regexp_extract_all(html, '(?s)<!--.*?-->|<[^>]*>|[^<]+') AS parts
        FROM rate_pages
        WHERE http_status < 400
    )
), opening AS (
    SELECT page_id, min(place) AS opens
    FROM tokens
    WHERE list_contains(
        regexp_split_to_array(regexp_extract(token, '(?is)^<span\s(?:.*\s)?class=["'']([^"'']*)', 1), '\s+'),
        'ccOutputRslt')
    GROUP BY page_id
), depths AS (
    SELECT *,
        sum(regexp_matches(token, '(?i)^<span[\s>]')::INT - regexp_matches(token, '(?i)^</span')::INT)
            OVER (PARTITION BY page_id ORDER BY place) AS depth
    FROM tokens JOIN opening USING (page_id)
    WHERE place >= opens
), inside AS (
    FROM depths QUALIFY min(depth) OVER (PARTITION BY page_id ORDER BY place) > 0
), words AS (
    SELECT page_id,
        regexp_extract(
            string_agg(regexp_replace(replace(token, '&nbsp;', ' '), '^\s+|\s+$', '', 'g'), '' ORDER BY place),
            '\S+') AS word
    FROM inside
    WHERE token NOT LIKE '<%'
    GROUP BY page_id
), found AS (
    SELECT page_id, try_cast(word AS DOUBLE) AS shown
    FROM words
    WHERE regexp_full_match(word, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
)
SELECT page_id, coalesce(shown, 0.20) AS rate, shown IS NULL AS is_fallback
FROM rate_pages LEFT JOIN found USING (page_id)
