WITH muni_pass AS (
    SELECT * FROM (
        SELECT ano, id_municipio, serie, rede, (CASE WHEN isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao ELSE round((taxa_alfabetizacao)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS taxa_alfabetizacao,
               (CASE WHEN isnan(media_portugues) THEN media_portugues ELSE round((media_portugues)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS media_portugues, proporcao_aluno_nivel_0, proporcao_aluno_nivel_1, proporcao_aluno_nivel_2, proporcao_aluno_nivel_3, proporcao_aluno_nivel_4, proporcao_aluno_nivel_5, proporcao_aluno_nivel_6, proporcao_aluno_nivel_7, proporcao_aluno_nivel_8
        FROM municipal_results
    ) WHERE id_municipio IS NOT NULL AND length(id_municipio) = 7 AND taxa_alfabetizacao IS NOT NULL AND NOT isnan(taxa_alfabetizacao) AND taxa_alfabetizacao BETWEEN 0 AND 100 AND ano BETWEEN 2020 AND 2030
),
per AS (
    SELECT id_municipio, serie, ano, count(*) AS linhas, (CASE WHEN count(CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END) > 0 THEN sign(sum(CAST(round((taxa_alfabetizacao) * 100) AS BIGINT))) * ((2 * abs(sum(CAST(round((taxa_alfabetizacao) * 100) AS BIGINT))) + count(CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END)) // (2 * count(CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END))) / 100.0 END) AS taxa_media
    FROM muni_pass WHERE rede = '3' GROUP BY id_municipio, serie, ano
)
SELECT id_municipio, serie, ano, linhas, taxa_media,
       lag(ano) OVER (PARTITION BY id_municipio, serie ORDER BY ano) AS ano_anterior,
       (CASE WHEN isnan(taxa_media - lag(taxa_media) OVER (PARTITION BY id_municipio, serie ORDER BY ano)) THEN taxa_media - lag(taxa_media) OVER (PARTITION BY id_municipio, serie ORDER BY ano) ELSE round((taxa_media - lag(taxa_media) OVER (PARTITION BY id_municipio, serie ORDER BY ano))::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS variacao_pp
FROM per
