SELECT doc_id AS restaurant_id, pos::INTEGER AS pos, dish_id, name, price, dish_category
FROM current_documents JOIN menu_items USING (line_no)
WHERE collection_name = 'restaurants'
