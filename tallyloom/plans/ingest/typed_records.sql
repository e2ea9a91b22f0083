-- Cleans the list `fields` of a relation `records`, which the including statement defines.
WITH prepared AS (
    SELECT *,
           [regexp_replace(bare, '^[\pZ\t-\r\x{1c}-\x{1f}\x{85}]+|[\pZ\t-\r\x{1c}-\x{1f}\x{85}]+$', '', 'g')
            FOR bare IN [regexp_replace(coalesce(cell, ''), '[$,"]', '', 'g') FOR cell IN fields[18:21]]] AS number_texts,
           [replace(regexp_replace(cell, '^[\pZ\t-\r\x{1c}-\x{1f}\x{85}]+|[\pZ\t-\r\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '"', '')
            FOR cell IN fields[3:4]] AS date_texts
    FROM records
), converted AS (
    SELECT *,
           [CASE WHEN cell = '' THEN 0
                 WHEN regexp_full_match(cell, '[+-]?(\d+(_\d+)*(\.(\d+(_\d+)*)?)?|\.\d+(_\d+)*)([eE][+-]?\d+(_\d+)*)?')
                      AND isfinite(try_cast(replace(cell, '_', '') AS DOUBLE))
                 THEN try_cast(replace(cell, '_', '') AS DOUBLE) END
            FOR cell IN number_texts] AS numbers,
           [CASE WHEN contains(cell, '0000') THEN NULL
                 WHEN regexp_full_match(cell, '\d\d?[-/]\d\d?[-/]\d{4}')
                 THEN try_strptime(cell, ['%m-%d-%Y', '%d-%m-%Y', '%m/%d/%Y', '%d/%m/%Y'])
                 WHEN regexp_full_match(cell, '\d{4}[-/]\d\d?[-/]\d\d?') THEN try_strptime(cell, ['%Y-%m-%d', '%Y/%m/%d'])
                 WHEN regexp_full_match(cell, '\d\d?-\d\d?-\d\d') THEN try_strptime(cell, ['%m-%d-%y', '%d-%m-%y']) END
            FOR cell IN date_texts]::DATE[] AS dates
    FROM prepared
)
SELECT *,
       coalesce(fields[1], '') AS row_id,
       coalesce(fields[2], '') AS order_id,
       dates[1] AS order_date,
       dates[2] AS ship_date,
       numbers[1] AS sales,
       try_cast(trunc(numbers[2]) AS BIGINT) AS quantity,
       numbers[3] AS discount,
       numbers[4] AS profit,
       CASE WHEN sales = 0 THEN 0 ELSE profit / sales END AS profit_margin,
       CASE WHEN parse_reason IS NOT NULL THEN parse_reason
            WHEN sales IS NULL THEN 'bad_sales'
            WHEN profit IS NULL THEN 'bad_profit'
            WHEN quantity IS NULL THEN 'bad_quantity'
       END AS reason
FROM converted
