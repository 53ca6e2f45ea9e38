-- The raw lines, with `doc` set where a line is one JSON object. Each byte above 127 is turned
-- into the JSON escape of the same number, which is what reading it as ISO-8859-1 comes to.
SELECT object_key, line_no, raw_line,
    CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END::JSON AS doc
FROM (
    SELECT *,
        decode(regexp_replace(raw_line::VARCHAR, '\\x([89A-F].)', '\\x5Cu00\1', 'g')::BLOB) AS text
    FROM object_lines
)
