"""Reference SQL (DuckDB) for the file, export and SQL-function jobs, over the source tables as views."""

# Every line of every file, tagged with its path.
LINES_WITH_FILE_NAME_SQL = "SELECT path, line FROM text_lines"

# Each file's bytes: its lines in order, each followed by a newline.
WHOLE_FILE_READ_SQL = """
SELECT path, encode(string_agg(line || chr(10), '' ORDER BY line_no)) AS content,
       CAST(octet_length(encode(string_agg(line || chr(10), '' ORDER BY line_no))) AS BIGINT) AS length
FROM text_lines GROUP BY path
"""

SMALL_FILES_PACK_SQL = """
SELECT path, encode(string_agg(line || chr(10), '' ORDER BY line_no)) AS content FROM text_lines GROUP BY path
"""

SQL_ON_FILES_SQL = "SELECT area, count(*) AS n FROM cities GROUP BY area"

UDF_ADD_FIVE_SQL = "SELECT DISTINCT city_id, city_id + 5 AS plus_n FROM visit_actions"

UDF_NAME_PREFIX_SQL = "SELECT city_id, 'Name:' || city_name AS label FROM cities"

DELIMITED_TEXT_EXPORT_SQL = """
SELECT CAST(product_id AS VARCHAR) || chr(9) || coalesce(product_name, '') || chr(9) || coalesce(extend_info, '') AS line
FROM products
"""
