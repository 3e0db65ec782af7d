SELECT group_code, report_date, count(*) AS n_banks,
       median(net_asset) FILTER (isfinite(net_asset)) AS net_asset, median(asset) FILTER (isfinite(asset)) AS asset,
       median(liability) FILTER (isfinite(liability)) AS liability,
       median(deposits) FILTER (isfinite(deposits)) AS deposits,
       median(efficiency) FILTER (isfinite(efficiency)) AS efficiency
FROM {{last_amendments}} WHERE group_code IS NOT NULL GROUP BY group_code, report_date
