-- One row per message: its fields, or its reject reason.
SELECT * EXCLUDE (received_at) FROM {{decoded_messages}}
