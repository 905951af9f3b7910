-- with: stored_links
SELECT DISTINCT * FROM stored_links WHERE name IS NOT NULL
