SELECT id_municipio, ano, serie, rede, (CASE WHEN isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao ELSE round((taxa_alfabetizacao)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS taxa_alfabetizacao,
       coalesce(id_municipio IS NOT NULL AND length(id_municipio) = 7, false) AS _dq_id_municipio_valido,
       coalesce((CASE WHEN isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao ELSE round((taxa_alfabetizacao)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) IS NOT NULL AND NOT isnan((CASE WHEN isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao ELSE round((taxa_alfabetizacao)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END)) AND (CASE WHEN isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao ELSE round((taxa_alfabetizacao)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) BETWEEN 0 AND 100, false) AS _dq_taxa_valida,
       coalesce(ano BETWEEN 2020 AND 2030, false) AS _dq_ano_valido,
       coalesce(id_municipio IS NOT NULL AND length(id_municipio) = 7 AND (CASE WHEN isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao ELSE round((taxa_alfabetizacao)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) IS NOT NULL AND NOT isnan((CASE WHEN isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao ELSE round((taxa_alfabetizacao)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END)) AND (CASE WHEN isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao ELSE round((taxa_alfabetizacao)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) BETWEEN 0 AND 100 AND ano BETWEEN 2020 AND 2030, false) AS _dq_passou
FROM municipal_results
