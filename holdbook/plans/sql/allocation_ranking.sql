-- Securities and industries by latest value.
-- Uses: allocation_nodes
SELECT investor_id, node_level,
       row_number() OVER (PARTITION BY investor_id, node_level
                          ORDER BY amount_eur DESC, node_name, sector, ticker)::INT AS ranking,
       node_name, sector, industry, ticker, amount_eur
FROM allocation_nodes WHERE node_level IN ('security', 'industry')
