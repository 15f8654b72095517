SELECT
    doc_id AS client_id,
    strings['name'] AS name,
    strings['phone'] AS phone,
    strings['birthday'] AS birthday,
    strings['email'] AS email,
    strings['login'] AS login,
    strings['address'] AS address
FROM current_documents
WHERE collection_name = 'clients'
