"""Reference SQL (DuckDB) for the stream jobs' final results, over topic_messages as a view.

Each states what the stream must hold once the whole table has streamed:
one row per distinct record, every record counted, late ones included.
"""

_RECORDS = 'SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp" FROM topic_messages'

_WORDS = f"""
SELECT "timestamp", unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                           ELSE string_split(rtrim(value, ' '), ' ') END) AS word
FROM ({_RECORDS}) WHERE topic = 'words'
"""

STREAM_TOPIC_INGEST_SQL = _RECORDS

STREAM_TOPIC_PUBLISH_SQL = f"SELECT 'words_out' AS topic, key, value FROM ({_RECORDS}) WHERE topic = 'words'"

STREAM_BATCH_TRANSFORM_SQL = f"""SELECT "partition", "offset", repeat(value, 2) AS doubled FROM ({_RECORDS}) WHERE topic = 'first'"""

STREAM_STAMP_KEYS_SQL = f"""
SELECT topic, "partition", "offset", CAST(epoch_us("timestamp") // 1000 AS VARCHAR) || coalesce(key, '') AS key, value
FROM ({_RECORDS})
"""

STREAM_WINDOWED_WORD_COUNT_SQL = f"""
SELECT to_timestamp(floor(epoch("timestamp") / 3) * 3) AS window_start,
       to_timestamp(floor(epoch("timestamp") / 3) * 3 + 3) AS window_end, word, count(*) AS n
FROM ({_WORDS}) GROUP BY 1, 2, 3
"""

STREAM_RUNNING_WORD_COUNT_SQL = f"SELECT word, count(*) AS n FROM ({_WORDS}) GROUP BY 1"

STREAM_SLIDING_WORD_ROWS_SQL = f"""
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 9) AS window_end, word FROM (
  SELECT word, unnest([floor(epoch("timestamp") / 3) * 3 - 6, floor(epoch("timestamp") / 3) * 3 - 3,
                       floor(epoch("timestamp") / 3) * 3]) AS s
  FROM ({_WORDS})
)
"""

STREAM_SLIDING_SUM_SQL = f"""
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 9) AS window_end, CAST(sum(v) AS BIGINT) AS total FROM (
  SELECT CAST(value AS BIGINT) AS v,
         unnest([floor(epoch("timestamp") / 3) * 3 - 6, floor(epoch("timestamp") / 3) * 3 - 3,
                 floor(epoch("timestamp") / 3) * 3]) AS s
  FROM ({_RECORDS}) WHERE topic = 'numbers' AND regexp_full_match(value, '-?[0-9]+')
) GROUP BY 1, 2
"""
