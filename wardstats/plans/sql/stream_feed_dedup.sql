-- The distinct rows of the charge feed.
SELECT DISTINCT * FROM charge_feed
