SELECT *, CASE WHEN NOT coalesce(regexp_full_match(year, '[0-9]{4}'), false) THEN 'bad_year' ELSE 'bad_trade_usd' END AS reason FROM trade_records WHERE coalesce(year <> 'year', true) AND (NOT coalesce(regexp_full_match(year, '[0-9]{4}'), false) OR NOT coalesce(regexp_full_match(trade_usd, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'), false))
