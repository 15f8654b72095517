SELECT
    sha256(id::VARCHAR) AS hk_person_id,
    name,
    country,
    (report_year - year(born))::INTEGER AS age,
    age_group,
    count(*) AS messages
FROM busiest_groups JOIN current_messages USING (msg_group_id) JOIN people ON id = msg_from JOIN age_groups USING (id)
WHERE report_year = 2027
GROUP BY ALL
