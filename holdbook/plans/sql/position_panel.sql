-- The daily panel.
-- Uses: scoped_panel
SELECT * EXCLUDE (scope) FROM scoped_panel WHERE scope = 'all'
