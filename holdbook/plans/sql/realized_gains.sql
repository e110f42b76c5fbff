-- Lots matched first in, first out, by overlapping every purchase with every sale.
-- Uses: position_events
WITH days AS (
    SELECT investor_id, ticker, event_date, trade_cash_eur AS cash,
           trade_quantity / coalesce((
               SELECT product(split_ratio) FROM position_events later
               WHERE (later.investor_id, later.ticker) = (e.investor_id, e.ticker)
                 AND later.event_date > e.event_date), 1) AS shares
    FROM position_events e
), lots AS (
    SELECT *, abs(shares) AS size, sum(abs(shares)) OVER (
               PARTITION BY investor_id, ticker, shares > 0 ORDER BY event_date) AS reach,
           coalesce((SELECT sum(abs(shares)) FROM days other
                     WHERE (other.investor_id, other.ticker) = (days.investor_id, days.ticker)
                       AND other.shares * sign(days.shares) < -1e-6), 0) AS opposite
    FROM days WHERE abs(shares) > 1e-6
), matched AS (
    SELECT investor_id, ticker, b.event_date AS purchase_date, s.event_date AS sale_date,
           least(b.reach, s.reach) - greatest(b.reach - b.size, s.reach - s.size) AS quantity,
           -b.cash * quantity / b.size AS cost_eur, s.cash * quantity / s.size AS proceeds_eur
    FROM lots b JOIN lots s USING (investor_id, ticker)
    WHERE b.shares > 0 AND s.shares < 0 AND quantity > 1e-6
    UNION ALL
    SELECT investor_id, ticker, if(shares > 0, event_date, NULL), if(shares < 0, event_date, NULL),
           least(size, reach - opposite) AS quantity,
           if(shares > 0, -cash * quantity / size, NULL),
           if(shares < 0, cash * quantity / size, NULL)
    FROM lots WHERE quantity > 1e-6
    UNION ALL
    SELECT investor_id, ticker, event_date, event_date, 0, 0, cash
    FROM days WHERE abs(shares) <= 1e-6 AND cash <> 0
)
SELECT *, proceeds_eur - cost_eur AS gain_eur FROM matched
