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
, route AS (SELECT 'indicador_municipio' AS entidade, count(*) FILTER (WHERE coalesce(id_municipio IS NOT NULL AND length(id_municipio) = 7 AND (CASE WHEN isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao ELSE round((taxa_alfabetizacao)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) IS NOT NULL AND NOT isnan((CASE WHEN isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao ELSE round((taxa_alfabetizacao)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END)) AND (CASE WHEN isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao ELSE round((taxa_alfabetizacao)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) BETWEEN 0 AND 100 AND ano BETWEEN 2020 AND 2030, false)) AS passed, count(*) FILTER (WHERE NOT (coalesce(id_municipio IS NOT NULL AND length(id_municipio) = 7 AND (CASE WHEN isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao ELSE round((taxa_alfabetizacao)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) IS NOT NULL AND NOT isnan((CASE WHEN isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao ELSE round((taxa_alfabetizacao)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END)) AND (CASE WHEN isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao ELSE round((taxa_alfabetizacao)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) BETWEEN 0 AND 100 AND ano BETWEEN 2020 AND 2030, false))) AS quarantined,
       CASE WHEN count(*) > 0 THEN round((100.0 * count(*) FILTER (WHERE coalesce(id_municipio IS NOT NULL AND length(id_municipio) = 7 AND (CASE WHEN isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao ELSE round((taxa_alfabetizacao)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) IS NOT NULL AND NOT isnan((CASE WHEN isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao ELSE round((taxa_alfabetizacao)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END)) AND (CASE WHEN isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao ELSE round((taxa_alfabetizacao)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) BETWEEN 0 AND 100 AND ano BETWEEN 2020 AND 2030, false)))::DECIMAL(38,10) / count(*), 1)::DOUBLE ELSE 0.0 END AS pct_passed
FROM municipal_results
UNION ALL
SELECT 'indicador_uf' AS entidade, count(*) FILTER (WHERE coalesce(sigla_uf IS NOT NULL AND length(sigla_uf) = 2 AND ano BETWEEN 2020 AND 2030, false)) AS passed, count(*) FILTER (WHERE NOT (coalesce(sigla_uf IS NOT NULL AND length(sigla_uf) = 2 AND ano BETWEEN 2020 AND 2030, false))) AS quarantined,
       CASE WHEN count(*) > 0 THEN round((100.0 * count(*) FILTER (WHERE coalesce(sigla_uf IS NOT NULL AND length(sigla_uf) = 2 AND ano BETWEEN 2020 AND 2030, false)))::DECIMAL(38,10) / count(*), 1)::DOUBLE ELSE 0.0 END AS pct_passed
FROM state_results
UNION ALL
SELECT 'meta_brasil' AS entidade, count(*) FILTER (WHERE coalesce(ano BETWEEN 2020 AND 2030, false)) AS passed, count(*) FILTER (WHERE NOT (coalesce(ano BETWEEN 2020 AND 2030, false))) AS quarantined,
       CASE WHEN count(*) > 0 THEN round((100.0 * count(*) FILTER (WHERE coalesce(ano BETWEEN 2020 AND 2030, false)))::DECIMAL(38,10) / count(*), 1)::DOUBLE ELSE 0.0 END AS pct_passed
FROM national_targets
UNION ALL
SELECT 'meta_uf' AS entidade, count(*) FILTER (WHERE coalesce(sigla_uf IS NOT NULL AND ano BETWEEN 2020 AND 2030, false)) AS passed, count(*) FILTER (WHERE NOT (coalesce(sigla_uf IS NOT NULL AND ano BETWEEN 2020 AND 2030, false))) AS quarantined,
       CASE WHEN count(*) > 0 THEN round((100.0 * count(*) FILTER (WHERE coalesce(sigla_uf IS NOT NULL AND ano BETWEEN 2020 AND 2030, false)))::DECIMAL(38,10) / count(*), 1)::DOUBLE ELSE 0.0 END AS pct_passed
FROM state_targets
UNION ALL
SELECT 'meta_municipio' AS entidade, count(*) FILTER (WHERE coalesce(id_municipio IS NOT NULL AND ano BETWEEN 2020 AND 2030, false)) AS passed, count(*) FILTER (WHERE NOT (coalesce(id_municipio IS NOT NULL AND ano BETWEEN 2020 AND 2030, false))) AS quarantined,
       CASE WHEN count(*) > 0 THEN round((100.0 * count(*) FILTER (WHERE coalesce(id_municipio IS NOT NULL AND ano BETWEEN 2020 AND 2030, false)))::DECIMAL(38,10) / count(*), 1)::DOUBLE ELSE 0.0 END AS pct_passed
FROM municipal_targets),
muni_pass AS (
    SELECT * FROM (
        SELECT ano, id_municipio, serie, rede, (CASE WHEN isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao ELSE round((taxa_alfabetizacao)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS taxa_alfabetizacao,
               (CASE WHEN isnan(media_portugues) THEN media_portugues ELSE round((media_portugues)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS media_portugues, proporcao_aluno_nivel_0, proporcao_aluno_nivel_1, proporcao_aluno_nivel_2, proporcao_aluno_nivel_3, proporcao_aluno_nivel_4, proporcao_aluno_nivel_5, proporcao_aluno_nivel_6, proporcao_aluno_nivel_7, proporcao_aluno_nivel_8
        FROM municipal_results
    ) WHERE id_municipio IS NOT NULL AND length(id_municipio) = 7 AND taxa_alfabetizacao IS NOT NULL AND NOT isnan(taxa_alfabetizacao) AND taxa_alfabetizacao BETWEEN 0 AND 100 AND ano BETWEEN 2020 AND 2030
),
mtgt_pass AS (
    SELECT ano, id_municipio, (CASE WHEN isnan(meta_alfabetizacao_2024) THEN meta_alfabetizacao_2024 ELSE round((meta_alfabetizacao_2024)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS meta_alfabetizacao_2024, (CASE WHEN isnan(meta_alfabetizacao_2025) THEN meta_alfabetizacao_2025 ELSE round((meta_alfabetizacao_2025)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS meta_alfabetizacao_2025, (CASE WHEN isnan(meta_alfabetizacao_2026) THEN meta_alfabetizacao_2026 ELSE round((meta_alfabetizacao_2026)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS meta_alfabetizacao_2026, (CASE WHEN isnan(meta_alfabetizacao_2027) THEN meta_alfabetizacao_2027 ELSE round((meta_alfabetizacao_2027)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS meta_alfabetizacao_2027, (CASE WHEN isnan(meta_alfabetizacao_2028) THEN meta_alfabetizacao_2028 ELSE round((meta_alfabetizacao_2028)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS meta_alfabetizacao_2028, (CASE WHEN isnan(meta_alfabetizacao_2029) THEN meta_alfabetizacao_2029 ELSE round((meta_alfabetizacao_2029)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS meta_alfabetizacao_2029, (CASE WHEN isnan(meta_alfabetizacao_2030) THEN meta_alfabetizacao_2030 ELSE round((meta_alfabetizacao_2030)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS meta_alfabetizacao_2030, nivel_alfabetizacao
    FROM municipal_targets WHERE id_municipio IS NOT NULL AND ano BETWEEN 2020 AND 2030
),
uav AS (
    SELECT m.id_municipio, m.ano, m.serie, 'municipal' AS rede, m.taxa_alfabetizacao, m.media_portugues,
           t.meta_alfabetizacao_2025 AS meta_2025, t.meta_alfabetizacao_2030 AS meta_2030, t.nivel_alfabetizacao,
           CASE WHEN m.taxa_alfabetizacao IS NOT NULL AND t.meta_alfabetizacao_2025 IS NOT NULL THEN (CASE WHEN isnan(m.taxa_alfabetizacao - t.meta_alfabetizacao_2025) THEN m.taxa_alfabetizacao - t.meta_alfabetizacao_2025 ELSE round((m.taxa_alfabetizacao - t.meta_alfabetizacao_2025)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) END AS gap_meta_2025,
           CASE WHEN m.taxa_alfabetizacao >= t.meta_alfabetizacao_2025 THEN 'ATINGIU' ELSE 'NAO_ATINGIU' END AS status_meta_2025
    FROM muni_pass m LEFT JOIN mtgt_pass t ON m.id_municipio = t.id_municipio AND m.ano = t.ano
    WHERE m.rede = '3'
),
state_pass AS (
    SELECT * FROM (
        SELECT ano, sigla_uf, serie, rede, (CASE WHEN isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao ELSE round((taxa_alfabetizacao)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS taxa_alfabetizacao,
               (CASE WHEN isnan(media_portugues) THEN media_portugues ELSE round((media_portugues)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS media_portugues
        FROM state_results
    ) WHERE sigla_uf IS NOT NULL AND length(sigla_uf) = 2 AND ano BETWEEN 2020 AND 2030
),
trend AS (
    SELECT sigla_uf, ano, serie, (CASE WHEN count(CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END) > 0 THEN sign(sum(CAST(round((taxa_alfabetizacao) * 100) AS BIGINT))) * ((2 * abs(sum(CAST(round((taxa_alfabetizacao) * 100) AS BIGINT))) + count(CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END)) // (2 * count(CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END))) / 100.0 END) AS taxa_media, (CASE WHEN isnan(min(taxa_alfabetizacao)) THEN min(taxa_alfabetizacao) ELSE round((min(taxa_alfabetizacao))::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS taxa_min,
           (CASE WHEN isnan(max(taxa_alfabetizacao)) THEN max(taxa_alfabetizacao) ELSE round((max(taxa_alfabetizacao))::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS taxa_max, (CASE WHEN isnan(stddev_samp(taxa_alfabetizacao)) THEN stddev_samp(taxa_alfabetizacao) ELSE round((stddev_samp(taxa_alfabetizacao))::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS taxa_desvio,
           (CASE WHEN count(CASE WHEN NOT isnan(media_portugues) THEN media_portugues END) > 0 THEN sign(sum(CAST(round((media_portugues) * 100) AS BIGINT))) * ((2 * abs(sum(CAST(round((media_portugues) * 100) AS BIGINT))) + count(CASE WHEN NOT isnan(media_portugues) THEN media_portugues END)) // (2 * count(CASE WHEN NOT isnan(media_portugues) THEN media_portugues END))) / 100.0 END) AS media_portugues_media
    FROM state_pass WHERE rede = '3' GROUP BY sigla_uf, ano, serie
),
ranked AS (
    SELECT id_municipio, sigla_uf, ano, serie, 'municipal' AS rede, taxa_alfabetizacao, media_portugues,
           CAST(rank() OVER (PARTITION BY sigla_uf, ano ORDER BY taxa_alfabetizacao DESC) AS INTEGER) AS ranking_uf
    FROM (SELECT m.*, s.uf AS sigla_uf FROM muni_pass m LEFT JOIN (VALUES ('11','RO'),('12','AC'),('13','AM'),('14','RR'),('15','PA'),('16','AP'),('17','TO'),('21','MA'),('22','PI'),('23','CE'),('24','RN'),('25','PB'),('26','PE'),('27','AL'),('28','SE'),('29','BA'),('31','MG'),('32','ES'),('33','RJ'),('35','SP'),('41','PR'),('42','SC'),('43','RS'),('50','MS'),('51','MT'),('52','GO'),('53','DF')) AS s(prefixo, uf) ON substr(m.id_municipio, 1, 2) = s.prefixo) x
    WHERE rede = '3'
),
nat_pass AS (SELECT ano, (CASE WHEN isnan(meta_alfabetizacao_2024) THEN meta_alfabetizacao_2024 ELSE round((meta_alfabetizacao_2024)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS meta_alfabetizacao_2024, (CASE WHEN isnan(meta_alfabetizacao_2025) THEN meta_alfabetizacao_2025 ELSE round((meta_alfabetizacao_2025)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS meta_alfabetizacao_2025, (CASE WHEN isnan(meta_alfabetizacao_2026) THEN meta_alfabetizacao_2026 ELSE round((meta_alfabetizacao_2026)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS meta_alfabetizacao_2026, (CASE WHEN isnan(meta_alfabetizacao_2027) THEN meta_alfabetizacao_2027 ELSE round((meta_alfabetizacao_2027)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS meta_alfabetizacao_2027, (CASE WHEN isnan(meta_alfabetizacao_2028) THEN meta_alfabetizacao_2028 ELSE round((meta_alfabetizacao_2028)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS meta_alfabetizacao_2028, (CASE WHEN isnan(meta_alfabetizacao_2029) THEN meta_alfabetizacao_2029 ELSE round((meta_alfabetizacao_2029)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS meta_alfabetizacao_2029, (CASE WHEN isnan(meta_alfabetizacao_2030) THEN meta_alfabetizacao_2030 ELSE round((meta_alfabetizacao_2030)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS meta_alfabetizacao_2030 FROM national_targets WHERE ano BETWEEN 2020 AND 2030),
stgt_pass AS (SELECT ano, sigla_uf, (CASE WHEN isnan(meta_alfabetizacao_2024) THEN meta_alfabetizacao_2024 ELSE round((meta_alfabetizacao_2024)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS meta_alfabetizacao_2024, (CASE WHEN isnan(meta_alfabetizacao_2025) THEN meta_alfabetizacao_2025 ELSE round((meta_alfabetizacao_2025)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS meta_alfabetizacao_2025, (CASE WHEN isnan(meta_alfabetizacao_2026) THEN meta_alfabetizacao_2026 ELSE round((meta_alfabetizacao_2026)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS meta_alfabetizacao_2026, (CASE WHEN isnan(meta_alfabetizacao_2027) THEN meta_alfabetizacao_2027 ELSE round((meta_alfabetizacao_2027)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS meta_alfabetizacao_2027, (CASE WHEN isnan(meta_alfabetizacao_2028) THEN meta_alfabetizacao_2028 ELSE round((meta_alfabetizacao_2028)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS meta_alfabetizacao_2028, (CASE WHEN isnan(meta_alfabetizacao_2029) THEN meta_alfabetizacao_2029 ELSE round((meta_alfabetizacao_2029)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS meta_alfabetizacao_2029, (CASE WHEN isnan(meta_alfabetizacao_2030) THEN meta_alfabetizacao_2030 ELSE round((meta_alfabetizacao_2030)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS meta_alfabetizacao_2030 FROM state_targets WHERE sigla_uf IS NOT NULL AND ano BETWEEN 2020 AND 2030),
comp AS (
    SELECT r.ano, r.sigla_uf, r.taxa_uf, n.meta_alfabetizacao_2025 AS meta_nacional_2025,
           n.meta_alfabetizacao_2030 AS meta_nacional_2030, t.meta_alfabetizacao_2025 AS meta_uf_2025,
           CASE WHEN r.taxa_uf IS NOT NULL AND n.meta_alfabetizacao_2025 IS NOT NULL THEN (CASE WHEN isnan(r.taxa_uf - n.meta_alfabetizacao_2025) THEN r.taxa_uf - n.meta_alfabetizacao_2025 ELSE round((r.taxa_uf - n.meta_alfabetizacao_2025)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) END AS gap_meta_nacional,
           CASE WHEN r.taxa_uf IS NOT NULL AND t.meta_alfabetizacao_2025 IS NOT NULL THEN (CASE WHEN isnan(r.taxa_uf - t.meta_alfabetizacao_2025) THEN r.taxa_uf - t.meta_alfabetizacao_2025 ELSE round((r.taxa_uf - t.meta_alfabetizacao_2025)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) END AS gap_meta_uf,
           CASE WHEN r.taxa_uf >= n.meta_alfabetizacao_2025 THEN 'ATINGIU' ELSE 'NAO_ATINGIU' END AS status_meta
    FROM (SELECT sigla_uf, ano, (CASE WHEN count(CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END) > 0 THEN sign(sum(CAST(round((taxa_alfabetizacao) * 100) AS BIGINT))) * ((2 * abs(sum(CAST(round((taxa_alfabetizacao) * 100) AS BIGINT))) + count(CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END)) // (2 * count(CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END))) / 100.0 END) AS taxa_uf FROM state_pass WHERE rede = '0' GROUP BY sigla_uf, ano) r
    LEFT JOIN nat_pass n ON r.ano = n.ano
    LEFT JOIN stgt_pass t ON r.ano = t.ano AND r.sigla_uf = t.sigla_uf
)
SELECT 'bronze' AS camada, entidade AS nome, rows_read AS linhas FROM score
UNION ALL SELECT 'silver_pass', entidade, passed FROM route
UNION ALL SELECT 'silver_quarantine', entidade, quarantined FROM route
UNION ALL SELECT 'gold', 'alfabetizacao_por_municipio', count(*) FROM uav
UNION ALL SELECT 'gold', 'evolucao_temporal', count(*) FROM trend
UNION ALL SELECT 'gold', 'ranking_municipios', count(*) FROM ranked
UNION ALL SELECT 'gold', 'comparacao_metas_nacionais', count(*) FROM comp
