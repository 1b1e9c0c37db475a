WITH s AS (SELECT success_metric AS v FROM current_features WHERE success_metric IS NOT NULL),
b AS (SELECT MIN(v) AS lo, MAX(v) AS hi, (MAX(v) - MIN(v)) / 20 AS w FROM s),
bins AS (SELECT range AS bin FROM range(0, 20)),
assigned AS (
  SELECT CASE WHEN b.hi = b.lo THEN 0
              ELSE (SELECT MAX(bin) FROM bins WHERE b.lo + bin * b.w <= s.v) END AS bin
  FROM s, b
)
SELECT CAST(bins.bin AS INTEGER) AS bin, b.lo + bins.bin * b.w AS lower, b.lo + (bins.bin + 1) * b.w AS upper,
       (SELECT COUNT(*) FROM assigned a WHERE a.bin = bins.bin) AS game_count
FROM bins, b
