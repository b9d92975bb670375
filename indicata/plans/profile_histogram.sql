WITH v AS (SELECT taxa_alfabetizacao AS x FROM municipal_results WHERE taxa_alfabetizacao IS NOT NULL AND NOT isnan(taxa_alfabetizacao)),
r AS (SELECT min(x) AS lo, max(x) AS hi, CASE WHEN min(x) = max(x) THEN 1 ELSE 40 END AS k FROM v),
b AS (SELECT CASE WHEN r.k = 1 THEN 1 ELSE least(CAST(floor((v.x - r.lo) / ((r.hi - r.lo) / 40)) AS INTEGER) + 1, 40) END AS bin FROM v, r),
g AS (SELECT CAST(i AS INTEGER) AS bin FROM r, range(1, r.k + 1) t(i))
SELECT g.bin, r.lo + (g.bin - 1) * (r.hi - r.lo) / r.k AS lower,
       CASE WHEN g.bin = r.k THEN r.hi ELSE r.lo + g.bin * (r.hi - r.lo) / r.k END AS upper,
       count(b.bin) AS contagem
FROM g CROSS JOIN r LEFT JOIN b ON b.bin = g.bin GROUP BY g.bin, r.lo, r.hi, r.k ORDER BY g.bin
