-- Every topic row with its typed fields, or with the reason why it is unusable.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(message_value) THEN message_value::JSON END AS body
    FROM raw_transactions
), members AS (
    SELECT *,
        body ->> '$.transaction_id' AS id_text,
        body ->> '$.user_id' AS user_text,
        regexp_extract(
            body ->> '$.timestamp',
            '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,6})?)(Z|[+-]\d\d:\d\d)?$',
            ['clock', 'zone']
        ) AS stamp,
        TRY_CAST(stamp['clock'] || coalesce(nullif(stamp['zone'], ''), 'Z') AS TIMESTAMPTZ) AS event_time,
        CASE
            WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN coalesce(id_text, '') = '' OR coalesce(user_text, '') = '' THEN 'missing_id'
            WHEN event_time IS NULL THEN 'bad_timestamp'
        END AS reject_reason,
        CASE WHEN reject_reason IS NULL THEN body END AS accepted
    FROM objects
)
SELECT received_at, topic_partition, topic_offset,
    accepted ->> '$.transaction_id' AS transaction_id,
    accepted ->> '$.user_id' AS user_id,
    CASE WHEN reject_reason IS NULL THEN event_time END AS timestamp,
    accepted ->> '$.merchant' AS merchant,
    accepted ->> '$.location' AS location,
    CASE WHEN json_type(accepted, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN (accepted ->> '$.amount')::DOUBLE END AS amount,
    CASE WHEN json_type(accepted, '$.card_present') = 'BOOLEAN'
        THEN (accepted ->> '$.card_present')::BOOLEAN END AS card_present,
    accepted ->> '$.card_type' AS card_type,
    reject_reason
FROM members
