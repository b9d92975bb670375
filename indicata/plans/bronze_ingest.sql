WITH gate AS (
SELECT 'indicador_municipio' AS entidade, 1 AS check_no, 'not_null' AS tipo, 'id_municipio' AS coluna, count(*) FILTER (WHERE id_municipio IS NULL) AS violacoes, 'FAIL' AS level, count(*) AS rows_read FROM municipal_results
UNION ALL
SELECT 'indicador_municipio' AS entidade, 2 AS check_no, 'not_null' AS tipo, 'ano' AS coluna, count(*) FILTER (WHERE ano IS NULL) AS violacoes, 'FAIL' AS level, count(*) AS rows_read FROM municipal_results
UNION ALL
SELECT 'indicador_municipio' AS entidade, 3 AS check_no, 'not_null' AS tipo, 'taxa_alfabetizacao' AS coluna, count(*) FILTER (WHERE taxa_alfabetizacao IS NULL) AS violacoes, 'FAIL' AS level, count(*) AS rows_read FROM municipal_results
UNION ALL
SELECT 'indicador_municipio' AS entidade, 4 AS check_no, 'range' AS tipo, 'taxa_alfabetizacao' AS coluna, count(*) FILTER (WHERE taxa_alfabetizacao IS NOT NULL AND (isnan(taxa_alfabetizacao) OR NOT (taxa_alfabetizacao BETWEEN 0 AND 100))) AS violacoes, 'FAIL' AS level, count(*) AS rows_read FROM municipal_results
UNION ALL
SELECT 'indicador_municipio' AS entidade, 5 AS check_no, 'in_set' AS tipo, 'rede' AS coluna, count(*) FILTER (WHERE rede IS NOT NULL AND rede NOT IN ('0','2','3','5')) AS violacoes, 'WARN' AS level, count(*) AS rows_read FROM municipal_results
UNION ALL
SELECT 'indicador_uf' AS entidade, 1 AS check_no, 'not_null' AS tipo, 'sigla_uf' AS coluna, count(*) FILTER (WHERE sigla_uf IS NULL) AS violacoes, 'FAIL' AS level, count(*) AS rows_read FROM state_results
UNION ALL
SELECT 'indicador_uf' AS entidade, 2 AS check_no, 'not_null' AS tipo, 'ano' AS coluna, count(*) FILTER (WHERE ano IS NULL) AS violacoes, 'FAIL' AS level, count(*) AS rows_read FROM state_results
UNION ALL
SELECT 'indicador_uf' AS entidade, 3 AS check_no, 'not_null' AS tipo, 'taxa_alfabetizacao' AS coluna, count(*) FILTER (WHERE taxa_alfabetizacao IS NULL) AS violacoes, 'WARN' AS level, count(*) AS rows_read FROM state_results
UNION ALL
SELECT 'indicador_uf' AS entidade, 4 AS check_no, 'range' AS tipo, 'taxa_alfabetizacao' AS coluna, count(*) FILTER (WHERE taxa_alfabetizacao IS NOT NULL AND (isnan(taxa_alfabetizacao) OR NOT (taxa_alfabetizacao BETWEEN 0 AND 100))) AS violacoes, 'WARN' AS level, count(*) AS rows_read FROM state_results
UNION ALL
SELECT 'meta_brasil' AS entidade, 1 AS check_no, 'not_null' AS tipo, 'ano' AS coluna, count(*) FILTER (WHERE ano IS NULL) AS violacoes, 'FAIL' AS level, count(*) AS rows_read FROM national_targets
UNION ALL
SELECT 'meta_brasil' AS entidade, 2 AS check_no, 'not_null' AS tipo, 'meta_alfabetizacao_2030' AS coluna, count(*) FILTER (WHERE meta_alfabetizacao_2030 IS NULL) AS violacoes, 'WARN' AS level, count(*) AS rows_read FROM national_targets
UNION ALL
SELECT 'meta_uf' AS entidade, 1 AS check_no, 'not_null' AS tipo, 'sigla_uf' AS coluna, count(*) FILTER (WHERE sigla_uf IS NULL) AS violacoes, 'FAIL' AS level, count(*) AS rows_read FROM state_targets
UNION ALL
SELECT 'meta_uf' AS entidade, 2 AS check_no, 'not_null' AS tipo, 'ano' AS coluna, count(*) FILTER (WHERE ano IS NULL) AS violacoes, 'FAIL' AS level, count(*) AS rows_read FROM state_targets
UNION ALL
SELECT 'meta_municipio' AS entidade, 1 AS check_no, 'not_null' AS tipo, 'id_municipio' AS coluna, count(*) FILTER (WHERE id_municipio IS NULL) AS violacoes, 'FAIL' AS level, count(*) AS rows_read FROM municipal_targets
UNION ALL
SELECT 'meta_municipio' AS entidade, 2 AS check_no, 'not_null' AS tipo, 'ano' AS coluna, count(*) FILTER (WHERE ano IS NULL) AS violacoes, 'FAIL' AS level, count(*) AS rows_read FROM municipal_targets
),
scored AS (SELECT *, CASE WHEN violacoes = 0 THEN 'PASS' ELSE level END AS status FROM gate),
score AS (SELECT entidade, round((100.0 * count(*) FILTER (WHERE status = 'PASS'))::DECIMAL(38,10) / count(*), 1)::DOUBLE AS score, count(*) FILTER (WHERE status = 'PASS') AS checks_passed, count(*) FILTER (WHERE status = 'FAIL') AS fail_checks, count(*) FILTER (WHERE status = 'WARN') AS warn_checks, max(rows_read) AS rows_read FROM scored GROUP BY entidade)
SELECT entidade, rows_read, CAST(checks_passed AS INTEGER) AS checks_passed, CAST(fail_checks AS INTEGER) AS fail_checks, score, fail_checks = 0 AS written FROM score
