WITH offers AS (
    SELECT *, CASE class_name WHEN 'A' THEN avga WHEN 'D' THEN avgd ELSE avgh END AS odds,
           odds > 1 AND odds * proba > 1 AS is_bet
    FROM (${holdout_cases})
)
SELECT coalesce(class_name, 'all') AS outcome, count(*) FILTER (is_bet) AS n_bets,
       count(*) FILTER (is_bet AND is_positive) AS n_won,
       coalesce(sum(odds) FILTER (is_bet AND is_positive), 0) AS paid,
       paid / nullif(n_bets, 0) AS paid_per_bet
FROM offers
GROUP BY ROLLUP (class_name)
