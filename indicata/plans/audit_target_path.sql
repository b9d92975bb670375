SELECT 'meta_brasil' AS entidade, CAST(NULL AS VARCHAR) AS territorio, ano,
       CAST(coalesce(meta_alfabetizacao_2025 < coalesce(meta_alfabetizacao_2024), false) AS INTEGER)
       + CAST(coalesce(meta_alfabetizacao_2026 < coalesce(meta_alfabetizacao_2025, meta_alfabetizacao_2024), false) AS INTEGER)
       + CAST(coalesce(meta_alfabetizacao_2027 < coalesce(meta_alfabetizacao_2026, meta_alfabetizacao_2025, meta_alfabetizacao_2024), false) AS INTEGER)
       + CAST(coalesce(meta_alfabetizacao_2028 < coalesce(meta_alfabetizacao_2027, meta_alfabetizacao_2026, meta_alfabetizacao_2025, meta_alfabetizacao_2024), false) AS INTEGER)
       + CAST(coalesce(meta_alfabetizacao_2029 < coalesce(meta_alfabetizacao_2028, meta_alfabetizacao_2027, meta_alfabetizacao_2026, meta_alfabetizacao_2025, meta_alfabetizacao_2024), false) AS INTEGER)
       + CAST(coalesce(meta_alfabetizacao_2030 < coalesce(meta_alfabetizacao_2029, meta_alfabetizacao_2028, meta_alfabetizacao_2027, meta_alfabetizacao_2026, meta_alfabetizacao_2025, meta_alfabetizacao_2024), false) AS INTEGER) AS quedas
FROM national_targets WHERE quedas > 0
UNION ALL
SELECT 'meta_uf' AS entidade, sigla_uf AS territorio, ano,
       CAST(coalesce(meta_alfabetizacao_2025 < coalesce(meta_alfabetizacao_2024), false) AS INTEGER)
       + CAST(coalesce(meta_alfabetizacao_2026 < coalesce(meta_alfabetizacao_2025, meta_alfabetizacao_2024), false) AS INTEGER)
       + CAST(coalesce(meta_alfabetizacao_2027 < coalesce(meta_alfabetizacao_2026, meta_alfabetizacao_2025, meta_alfabetizacao_2024), false) AS INTEGER)
       + CAST(coalesce(meta_alfabetizacao_2028 < coalesce(meta_alfabetizacao_2027, meta_alfabetizacao_2026, meta_alfabetizacao_2025, meta_alfabetizacao_2024), false) AS INTEGER)
       + CAST(coalesce(meta_alfabetizacao_2029 < coalesce(meta_alfabetizacao_2028, meta_alfabetizacao_2027, meta_alfabetizacao_2026, meta_alfabetizacao_2025, meta_alfabetizacao_2024), false) AS INTEGER)
       + CAST(coalesce(meta_alfabetizacao_2030 < coalesce(meta_alfabetizacao_2029, meta_alfabetizacao_2028, meta_alfabetizacao_2027, meta_alfabetizacao_2026, meta_alfabetizacao_2025, meta_alfabetizacao_2024), false) AS INTEGER) AS quedas
FROM state_targets WHERE quedas > 0
UNION ALL
SELECT 'meta_municipio' AS entidade, id_municipio AS territorio, ano,
       CAST(coalesce(meta_alfabetizacao_2025 < coalesce(meta_alfabetizacao_2024), false) AS INTEGER)
       + CAST(coalesce(meta_alfabetizacao_2026 < coalesce(meta_alfabetizacao_2025, meta_alfabetizacao_2024), false) AS INTEGER)
       + CAST(coalesce(meta_alfabetizacao_2027 < coalesce(meta_alfabetizacao_2026, meta_alfabetizacao_2025, meta_alfabetizacao_2024), false) AS INTEGER)
       + CAST(coalesce(meta_alfabetizacao_2028 < coalesce(meta_alfabetizacao_2027, meta_alfabetizacao_2026, meta_alfabetizacao_2025, meta_alfabetizacao_2024), false) AS INTEGER)
       + CAST(coalesce(meta_alfabetizacao_2029 < coalesce(meta_alfabetizacao_2028, meta_alfabetizacao_2027, meta_alfabetizacao_2026, meta_alfabetizacao_2025, meta_alfabetizacao_2024), false) AS INTEGER)
       + CAST(coalesce(meta_alfabetizacao_2030 < coalesce(meta_alfabetizacao_2029, meta_alfabetizacao_2028, meta_alfabetizacao_2027, meta_alfabetizacao_2026, meta_alfabetizacao_2025, meta_alfabetizacao_2024), false) AS INTEGER) AS quedas
FROM municipal_targets WHERE quedas > 0
