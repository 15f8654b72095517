SELECT
    sha256(id::VARCHAR) AS hk_person_id,
    id::VARCHAR AS person_id,
    name,
    born AS date_of_birthday,
    country,
    phone,
    e_mail AS email,
    'source_system' AS source
FROM people
