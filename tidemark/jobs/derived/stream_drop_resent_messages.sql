-- The first message of each key, and all without one.
SELECT message_id, message_key, created_at, payload
FROM outbox_messages
QUALIFY message_key IS NULL OR message_id = min(message_id) OVER (PARTITION BY message_key)
