-- Item-use quantities as integer text.
SELECT adprc_no, item_code, CAST(it_qty_used AS VARCHAR) AS quantity FROM item_treatment
