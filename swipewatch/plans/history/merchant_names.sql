-- Each spelling of a merchant with the most frequent one that differs only in case, white space or Unicode form.
WITH visits AS (
    SELECT merchant, user_id,
        trim(regexp_replace(lower(nfc_normalize(merchant)), '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) AS shop
    FROM transactions_by_user
    WHERE shop <> ''
), shops AS (
    SELECT shop, count(DISTINCT merchant) AS spelling_count, count(*) AS merchant_transaction_count,
        count(DISTINCT user_id) AS merchant_unique_users
    FROM visits
    GROUP BY shop
)
SELECT merchant,
    first(merchant) OVER (PARTITION BY shop ORDER BY transaction_count DESC, merchant) AS canonical_merchant,
    transaction_count, spelling_count, merchant_transaction_count, merchant_unique_users
FROM (SELECT shop, merchant, count(*) AS transaction_count FROM visits GROUP BY ALL)
JOIN shops USING (shop)
