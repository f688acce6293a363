SELECT DISTINCT
    md5(merchant_name || '-' || coalesce(merchant_category, '_dbt_utils_surrogate_key_null_')) AS merchant_id,
    merchant_name, merchant_category
FROM raw_transactions
WHERE merchant_name IS NOT NULL
