-- Every charge booked to the ward where the patient lay: each charge compared with all bed stays of its stay.
WITH c AS (SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * FROM adm_prc)),
booked AS (SELECT c.id, b.ward_id, row_number() OVER (PARTITION BY c.id ORDER BY b.entered_at DESC, b.ward_id) AS choice
           FROM c JOIN bed_stay b ON b.adm_no = c.adm_no AND b.entered_at <= c.adprc_date_time
                                 AND (b.left_at IS NULL OR b.left_at > c.adprc_date_time))
SELECT b.ward_id, strftime(adprc_date_time, '%Y-%m') AS month, any_value(w.ward_name), count(*),
       CAST(coalesce(sum(adprc_pat_cost + adprc_items_cost), 0) AS DECIMAL(20, 2))
FROM c LEFT JOIN booked b ON b.id = c.id AND b.choice = 1
LEFT JOIN (SELECT DISTINCT ward_id, ward_name FROM ward) w ON w.ward_id = b.ward_id
GROUP BY b.ward_id, month
