-- Item uses with '---' for a missing quantity.
SELECT adprc_no, item_code, coalesce(CAST(it_qty_used AS VARCHAR), '---') AS quantity FROM item_treatment
