WITH pr AS (SELECT *, CASE WHEN coalesce(regexp_full_match(trade_usd, '-?[0-9]*\.?[0-9]+'), false) THEN CAST(trade_usd AS DOUBLE) END AS v, CASE WHEN coalesce(regexp_full_match(quantity, '-?[0-9]*\.?[0-9]+'), false) THEN CAST(quantity AS DOUBLE) END AS q FROM trade_records WHERE coalesce(regexp_full_match(trade_usd, '-?[0-9]*\.?[0-9]+'), false) AND coalesce(regexp_full_match(quantity, '-?[0-9]*\.?[0-9]+'), false) AND CASE WHEN coalesce(regexp_full_match(quantity, '-?[0-9]*\.?[0-9]+'), false) THEN CAST(quantity AS DOUBLE) END > 0), p AS (SELECT comm_code, quantity_name, v / q AS price FROM pr), s AS (SELECT comm_code, quantity_name, count(*) AS n, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median, quantile_cont(price, 0.75) AS q3 FROM p GROUP BY 1, 2) SELECT s.comm_code, s.quantity_name, s.n, s.q1, s.median, s.q3, count(*) FILTER (WHERE p.price < s.q1 - 1.5 * (s.q3 - s.q1) OR p.price > s.q3 + 1.5 * (s.q3 - s.q1)) AS outliers FROM s JOIN p USING (comm_code, quantity_name) GROUP BY 1, 2, 3, 4, 5, 6
