-- Only the 16-bit counter can fail to hold its value.
SELECT row_id,
       CASE WHEN seq_int BETWEEN -32768 AND 32767 THEN {
           'ref': row_id::VARCHAR,
           'counter': try_cast(seq_int AS SMALLINT),
           'day': strftime(row_date, '%Y-%m-%d'),
           'amount': amount::VARCHAR
       } END AS record,
       CASE
           WHEN seq_int IS NULL THEN 'null_required'
           WHEN seq_int NOT BETWEEN -32768 AND 32767 THEN 'overflow'
       END AS error
FROM source_rows
