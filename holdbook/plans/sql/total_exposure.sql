-- All investors' holdings per security and day.
-- Uses: position_panel
SELECT ticker, panel_date, count(*) FILTER (quantity_cum > 0) AS long_holders,
       count(*) FILTER (quantity_cum < 0) AS short_holders, sum(quantity_cum) AS net_quantity,
       sum(value_eur) AS net_value_eur,
       first(investor_id ORDER BY quantity_cum DESC, investor_id) FILTER (quantity_cum > 0)
           AS top_investor_id,
       max(quantity_cum) / sum(quantity_cum) FILTER (quantity_cum > 0) AS top_share
FROM position_panel WHERE quantity_cum <> 0 GROUP BY ALL
