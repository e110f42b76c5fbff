-- Every trade with the latest earnings published before it.
-- Uses: countable_trades, earnings_history
SELECT DISTINCT ON (entry_id)
       entry_id, investor_id, t.ticker, transaction_date, period_date, report_date, eps_actual,
       surprise_percent, (transaction_date - report_date)::INT AS days_since_report
FROM countable_trades t
LEFT JOIN earnings_history e
    ON e.ticker = t.ticker AND eps_actual IS NOT NULL AND report_date < transaction_date
ORDER BY report_date DESC, period_date DESC
