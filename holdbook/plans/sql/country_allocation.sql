-- The treemap by country.
-- Uses: allocation_nodes
SELECT investor_id, node_level, country, ticker, amount_eur, share_pct, node_label
FROM allocation_nodes WHERE node_level IN ('total', 'country', 'security')
