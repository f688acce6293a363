WITH spelled AS (
    SELECT merchant_name, count(*) AS row_count,
        lower(nfc_normalize(trim(regexp_replace(merchant_name, '[\s\p{Z}]+', ' ', 'g')))) AS name
    FROM copies WHERE merchant_name IS NOT NULL
    GROUP BY merchant_name
)
SELECT merchant_name, row_count,
    first_value(merchant_name) OVER (PARTITION BY name ORDER BY row_count DESC, merchant_name) AS usual_spelling,
    count(*) OVER (PARTITION BY name) AS spellings
FROM spelled
QUALIFY spellings > 1
