WITH results AS (
    SELECT 'municipio' AS nivel, id_municipio AS territorio, ano, round(CAST(CAST(taxa_alfabetizacao AS VARCHAR) AS DECIMAL(38,18)), 2) AS taxa
    FROM municipal_results WHERE rede = '3' AND serie = 2 AND ano BETWEEN 2024 AND 2030 AND length(id_municipio) = 7 AND NOT isnan(taxa_alfabetizacao)
    UNION ALL
    SELECT 'uf' AS nivel, sigla_uf AS territorio, ano, round(CAST(CAST(taxa_alfabetizacao AS VARCHAR) AS DECIMAL(38,18)), 2) AS taxa
    FROM state_results WHERE rede = '3' AND serie = 2 AND ano BETWEEN 2024 AND 2030 AND length(sigla_uf) = 2 AND NOT isnan(taxa_alfabetizacao)
),
rates AS (
    SELECT nivel, territorio, ano, CAST(round(CAST(sum(taxa) AS DOUBLE) / count(*) + 1e-9, 2) AS DECIMAL(10,2)) AS taxa
    FROM results WHERE taxa BETWEEN 0 AND 100 GROUP BY nivel, territorio, ano
),
targets AS (
    SELECT 'municipio' AS nivel, id_municipio AS territorio, ano, meta_alfabetizacao_2024, meta_alfabetizacao_2025, meta_alfabetizacao_2026, meta_alfabetizacao_2027, meta_alfabetizacao_2028, meta_alfabetizacao_2029, meta_alfabetizacao_2030
    FROM municipal_targets WHERE id_municipio IS NOT NULL AND ano BETWEEN 2020 AND 2030
    UNION ALL
    SELECT 'uf' AS nivel, sigla_uf AS territorio, ano, meta_alfabetizacao_2024, meta_alfabetizacao_2025, meta_alfabetizacao_2026, meta_alfabetizacao_2027, meta_alfabetizacao_2028, meta_alfabetizacao_2029, meta_alfabetizacao_2030
    FROM state_targets WHERE sigla_uf IS NOT NULL AND ano BETWEEN 2020 AND 2030
),
paths AS (
    SELECT nivel, territorio,
           max(CASE WHEN NOT isnan(meta_alfabetizacao_2024) THEN round(CAST(CAST(meta_alfabetizacao_2024 AS VARCHAR) AS DECIMAL(38,18)), 2) END) AS m2024,
           max(CASE WHEN NOT isnan(meta_alfabetizacao_2025) THEN round(CAST(CAST(meta_alfabetizacao_2025 AS VARCHAR) AS DECIMAL(38,18)), 2) END) AS m2025,
           max(CASE WHEN NOT isnan(meta_alfabetizacao_2026) THEN round(CAST(CAST(meta_alfabetizacao_2026 AS VARCHAR) AS DECIMAL(38,18)), 2) END) AS m2026,
           max(CASE WHEN NOT isnan(meta_alfabetizacao_2027) THEN round(CAST(CAST(meta_alfabetizacao_2027 AS VARCHAR) AS DECIMAL(38,18)), 2) END) AS m2027,
           max(CASE WHEN NOT isnan(meta_alfabetizacao_2028) THEN round(CAST(CAST(meta_alfabetizacao_2028 AS VARCHAR) AS DECIMAL(38,18)), 2) END) AS m2028,
           max(CASE WHEN NOT isnan(meta_alfabetizacao_2029) THEN round(CAST(CAST(meta_alfabetizacao_2029 AS VARCHAR) AS DECIMAL(38,18)), 2) END) AS m2029,
           max(CASE WHEN NOT isnan(meta_alfabetizacao_2030) THEN round(CAST(CAST(meta_alfabetizacao_2030 AS VARCHAR) AS DECIMAL(38,18)), 2) END) AS m2030
    FROM (SELECT *, max(ano) OVER (PARTITION BY nivel, territorio) AS newest FROM targets) WHERE ano = newest
    GROUP BY nivel, territorio
),
joined AS (
    SELECT nivel, territorio, ano, taxa, CASE ano WHEN 2024 THEN m2024 WHEN 2025 THEN m2025 WHEN 2026 THEN m2026 WHEN 2027 THEN m2027 WHEN 2028 THEN m2028 WHEN 2029 THEN m2029 WHEN 2030 THEN m2030 END AS meta, m2030
    FROM rates LEFT JOIN paths USING (nivel, territorio)
)
SELECT nivel, territorio, ano, CAST(taxa AS DOUBLE) AS taxa, CAST(meta AS DOUBLE) AS meta_ano, CAST(meta - taxa AS DOUBLE) * -1 AS gap,
       taxa >= meta AS no_caminho,
       CASE WHEN ano < 2030 AND m2030 IS NOT NULL THEN greatest(round(CAST(m2030 - taxa AS DOUBLE) / (2030 - ano) + 1e-9, 2), 0) END AS ganho_anual
FROM joined
