SELECT
    sha256(id::VARCHAR) AS hk_group_id,
    id::VARCHAR AS group_id,
    created AS created_date,
    group_name AS title,
    'active' AS status,
    sha256(owner_id || chr(31) || id) AS hk_l_owner_id,
    sha256(owner_id::VARCHAR) AS hk_person_id,
    'source_system' AS source
FROM listed_groups
