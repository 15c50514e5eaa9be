-- Items with stock above 50 whose description contains 'Disposable', with their cost centre.
SELECT i.item_code, i.item_description, i.item_stock, c.cc_title
FROM item i JOIN costcentre c ON i.cc_code = c.cc_code
WHERE i.item_stock > 50 AND contains(i.item_description, 'Disposable')
ORDER BY i.item_code
