SELECT
    doc_id AS restaurant_id,
    strings['name'] AS name,
    strings['phone'] AS phone,
    strings['email'] AS email,
    strings['founding_day'] AS founding_day
FROM current_documents
WHERE collection_name = 'restaurants'
