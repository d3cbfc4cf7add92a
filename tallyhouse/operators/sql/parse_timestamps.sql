-- A time is valid if printing it gives its text back.
SELECT COLUMNS(lambda name: NOT regexp_matches(name, '(_timestamp|_at|_date)$')),
    CASE WHEN strftime(try_cast(COLUMNS('(_timestamp|_at|_date)$') AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
            = COLUMNS('(_timestamp|_at|_date)$')
        THEN try_cast(COLUMNS('(_timestamp|_at|_date)$') AS TIMESTAMP)
    END
FROM shop_orders
