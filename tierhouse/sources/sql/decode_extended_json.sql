SELECT
    line_no,
    doc_exports.collection_name,
    doc_id IS NOT NULL AS readable,
    doc_id,
    update_time,
    strings['name'] AS name,
    len(menu)::INTEGER AS menu_items
FROM doc_exports LEFT JOIN readable_lines USING (line_no)
