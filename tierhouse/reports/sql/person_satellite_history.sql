SELECT
    sha256(id::VARCHAR) AS hk_person_id,
    (row_number() OVER (PARTITION BY id ORDER BY line_no))::INTEGER AS version,
    line_no,
    name,
    born AS date_of_birthday,
    country,
    phone,
    e_mail AS email,
    line_no = max(line_no) OVER (PARTITION BY id) AS is_current
FROM (
    SELECT *, to_json([name, born::VARCHAR, country, phone, e_mail]) AS state
    FROM person_lines
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY line_no)
)
