-- Messages sent within an hour of their row.
SELECT message_id, row_id, account_id, epoch_us(created_at) - epoch_us(row_time) AS wait_micros
FROM source_rows JOIN outbox_messages USING (row_id)
WHERE created_at BETWEEN row_time AND row_time + INTERVAL 1 HOUR
