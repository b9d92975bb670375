SELECT 'indicador_municipio' AS entidade, count(*) FILTER (WHERE coalesce(id_municipio IS NOT NULL AND length(id_municipio) = 7 AND (CASE WHEN isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao ELSE round((taxa_alfabetizacao)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) IS NOT NULL AND NOT isnan((CASE WHEN isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao ELSE round((taxa_alfabetizacao)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END)) AND (CASE WHEN isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao ELSE round((taxa_alfabetizacao)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) BETWEEN 0 AND 100 AND ano BETWEEN 2020 AND 2030, false)) AS passed, count(*) FILTER (WHERE NOT (coalesce(id_municipio IS NOT NULL AND length(id_municipio) = 7 AND (CASE WHEN isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao ELSE round((taxa_alfabetizacao)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) IS NOT NULL AND NOT isnan((CASE WHEN isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao ELSE round((taxa_alfabetizacao)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END)) AND (CASE WHEN isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao ELSE round((taxa_alfabetizacao)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) BETWEEN 0 AND 100 AND ano BETWEEN 2020 AND 2030, false))) AS quarantined,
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
FROM municipal_targets
