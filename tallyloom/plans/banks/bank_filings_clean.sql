SELECT cert, report_date, filing_id, n_versions, group_code, if(isfinite(net_asset), net_asset, NULL) AS net_asset,
       if(isfinite(value_change), value_change, NULL) AS value_change
FROM {{last_amendments}}
