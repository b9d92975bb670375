SELECT 'indicador_municipio' AS entidade, ano, count(*) AS linhas FROM municipal_results WHERE coalesce(id_municipio IS NOT NULL AND length(id_municipio) = 7 AND (CASE WHEN isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao ELSE round((taxa_alfabetizacao)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) IS NOT NULL AND NOT isnan((CASE WHEN isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao ELSE round((taxa_alfabetizacao)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END)) AND (CASE WHEN isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao ELSE round((taxa_alfabetizacao)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) BETWEEN 0 AND 100 AND ano BETWEEN 2020 AND 2030, false) GROUP BY ano
UNION ALL
SELECT 'indicador_uf' AS entidade, ano, count(*) AS linhas FROM state_results WHERE coalesce(sigla_uf IS NOT NULL AND length(sigla_uf) = 2 AND ano BETWEEN 2020 AND 2030, false) GROUP BY ano
UNION ALL
SELECT 'meta_brasil' AS entidade, ano, count(*) AS linhas FROM national_targets WHERE coalesce(ano BETWEEN 2020 AND 2030, false) GROUP BY ano
UNION ALL
SELECT 'meta_uf' AS entidade, ano, count(*) AS linhas FROM state_targets WHERE coalesce(sigla_uf IS NOT NULL AND ano BETWEEN 2020 AND 2030, false) GROUP BY ano
UNION ALL
SELECT 'meta_municipio' AS entidade, ano, count(*) AS linhas FROM municipal_targets WHERE coalesce(id_municipio IS NOT NULL AND ano BETWEEN 2020 AND 2030, false) GROUP BY ano
