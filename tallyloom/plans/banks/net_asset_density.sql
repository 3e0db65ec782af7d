WITH observed AS (
    SELECT group_code, net_asset AS v FROM bank_quarters WHERE group_code IS NOT NULL AND isfinite(net_asset)
), grid AS (
    SELECT *, unnest(range(1000))::INT AS point_no
    FROM (SELECT group_code, min(v) AS low, max(v) - min(v) AS span, stddev_samp(v) * count(*) ** -0.2 AS bandwidth
          FROM observed GROUP BY group_code HAVING span > 0)
)
SELECT group_code, point_no, x, avg(exp(-pow((x - v) / bandwidth, 2) / 2)) / bandwidth / sqrt(2 * pi()) AS density,
       bandwidth
FROM (SELECT *, low - span / 2 + point_no * 2 * span / 999 AS x FROM grid) JOIN observed USING (group_code)
GROUP BY group_code, point_no, x, bandwidth
