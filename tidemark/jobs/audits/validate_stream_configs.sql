-- The first fault of each definition.
WITH given AS (
    SELECT stream_id, lower(entry.option_name) AS name, arg_max(entry.option_value, place) AS text
    FROM stream_configs, unnest(option_list) WITH ORDINALITY AS entries (entry, place)
    GROUP BY ALL
),
definitions AS (
    SELECT stream_id,
           max(text) FILTER (name = 'url') AS url,
           max(text) FILTER (name = 'dbtable') AS dbtable,
           max(text) FILTER (name = 'query') AS query,
           max(text) FILTER (name = 'offsetcolumn') AS offset_column,
           max(text) FILTER (name = 'maxtriggeroffsetrange') AS step,
           max(text) FILTER (name = 'startingoffset') AS start
    FROM stream_configs LEFT JOIN given USING (stream_id)
    GROUP BY stream_id
),
typed AS (
    SELECT *,
           (
               SELECT arg_min(data_type, column_no)
               FROM source_columns
               WHERE table_name = dbtable AND lower(column_name) = lower(offset_column)
           ) AS data_type
    FROM definitions
),
checked AS (
    SELECT stream_id, data_type,
           CASE
               WHEN data_type IN ('tinyint', 'smallint', 'int', 'bigint') THEN '\d+'
               WHEN data_type IN ('float', 'double') OR data_type LIKE 'decimal%' THEN '\d+(\.\d+)?'
               WHEN data_type = 'date' THEN 'P(\d+Y)?(\d+M)?(\d+W)?(\d+D)?'
               WHEN data_type = 'timestamp' THEN 'P(\d+D)?(T(\d+H)?(\d+M)?(\d+(\.\d+)?S)?)?'
           END AS step_pattern,
           CASE data_type
               WHEN 'tinyint' THEN start SIMILAR TO '[+-]?\d+' AND try_cast(start AS TINYINT) IS NOT NULL
               WHEN 'smallint' THEN start SIMILAR TO '[+-]?\d+' AND try_cast(start AS SMALLINT) IS NOT NULL
               WHEN 'int' THEN start SIMILAR TO '[+-]?\d+' AND try_cast(start AS INT) IS NOT NULL
               WHEN 'bigint' THEN start SIMILAR TO '[+-]?\d+' AND try_cast(start AS BIGINT) IS NOT NULL
               WHEN 'date' THEN start SIMILAR TO '\d{4}-\d\d-\d\d' AND try_cast(start AS DATE) IS NOT NULL
               WHEN 'timestamp' THEN start SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?'
                   AND try_cast(start AS TIMESTAMP) IS NOT NULL
               ELSE start SIMILAR TO '[-+.eE\d]+' AND isfinite(try_cast(start AS DOUBLE)) IS TRUE
           END AS is_value,
           CASE
               WHEN url IS NULL THEN 'no_url'
               WHEN (dbtable IS NULL) = (query IS NULL) THEN 'bad_relation'
               WHEN offset_column IS NULL THEN 'no_offset_column'
               WHEN query IS NOT NULL THEN 'unchecked'
               WHEN data_type IS NULL THEN 'unknown_column'
               WHEN step_pattern IS NULL THEN 'unsupported_type'
               WHEN NOT (step SIMILAR TO step_pattern AND step SIMILAR TO '.*[1-9].*') OR step LIKE '%T' THEN 'bad_range'
               WHEN start NOT IN ('earliest', 'latest') AND NOT is_value THEN 'bad_start'
               ELSE 'ok'
           END AS status
    FROM typed
)
SELECT stream_id, status,
       if(status IN ('unsupported_type', 'bad_range', 'bad_start', 'ok'), data_type, NULL) AS offset_type
FROM checked
