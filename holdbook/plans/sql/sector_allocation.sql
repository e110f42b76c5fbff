-- The treemap by sector and industry.
-- Uses: allocation_nodes
SELECT investor_id, node_level, sector, industry, ticker, amount_eur, share_pct, node_label
FROM allocation_nodes WHERE node_level <> 'country'
