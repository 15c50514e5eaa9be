-- Items with the title of their cost centre.
SELECT i.cc_code, i.item_code, i.item_description, i.item_stock, c.cc_title
FROM item i JOIN costcentre c ON c.cc_code = i.cc_code
