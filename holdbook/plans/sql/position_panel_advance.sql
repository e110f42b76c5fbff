-- A panel that has been moved on equals one that is built at once.
-- Uses: position_panel
FROM position_panel
