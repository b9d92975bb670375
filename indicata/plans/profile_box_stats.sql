WITH v AS (SELECT serie, taxa_alfabetizacao AS x FROM municipal_results WHERE serie IS NOT NULL AND taxa_alfabetizacao IS NOT NULL AND NOT isnan(taxa_alfabetizacao)),
q AS (SELECT serie, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS mediana, quantile_cont(x, 0.75) AS q3 FROM v GROUP BY serie)
SELECT q.serie, q.n, q.q1, q.mediana, q.q3, q.q3 - q.q1 AS iqr,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1) AND x <= q3 + 1.5 * (q3 - q1)) AS bigode_inf,
       max(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1) AND x <= q3 + 1.5 * (q3 - q1)) AS bigode_sup,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN v ON q.serie = v.serie GROUP BY q.serie, q.n, q.q1, q.mediana, q.q3
