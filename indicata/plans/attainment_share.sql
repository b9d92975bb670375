WITH muni_pass AS (
    SELECT * FROM (
        SELECT ano, id_municipio, serie, rede, (CASE WHEN isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao ELSE round((taxa_alfabetizacao)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS taxa_alfabetizacao,
               (CASE WHEN isnan(media_portugues) THEN media_portugues ELSE round((media_portugues)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS media_portugues, proporcao_aluno_nivel_0, proporcao_aluno_nivel_1, proporcao_aluno_nivel_2, proporcao_aluno_nivel_3, proporcao_aluno_nivel_4, proporcao_aluno_nivel_5, proporcao_aluno_nivel_6, proporcao_aluno_nivel_7, proporcao_aluno_nivel_8
        FROM municipal_results
    ) WHERE id_municipio IS NOT NULL AND length(id_municipio) = 7 AND taxa_alfabetizacao IS NOT NULL AND NOT isnan(taxa_alfabetizacao) AND taxa_alfabetizacao BETWEEN 0 AND 100 AND ano BETWEEN 2020 AND 2030
),
state_pass AS (
    SELECT * FROM (
        SELECT ano, sigla_uf, serie, rede, (CASE WHEN isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao ELSE round((taxa_alfabetizacao)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS taxa_alfabetizacao,
               (CASE WHEN isnan(media_portugues) THEN media_portugues ELSE round((media_portugues)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS media_portugues
        FROM state_results
    ) WHERE sigla_uf IS NOT NULL AND length(sigla_uf) = 2 AND ano BETWEEN 2020 AND 2030
),
latest AS (SELECT * FROM muni_pass WHERE rede = '3' AND ano = (SELECT max(ano) FROM state_pass)),
tgt AS (
    SELECT id_municipio, meta_alfabetizacao_2025 AS meta FROM (
        SELECT *, row_number() OVER (PARTITION BY id_municipio ORDER BY ano DESC NULLS LAST, meta_alfabetizacao_2025 DESC NULLS LAST) AS rn
        FROM municipal_targets WHERE id_municipio IS NOT NULL) WHERE rn = 1
),
c AS (
    SELECT count(*) FILTER (WHERE t.meta IS NOT NULL) AS com_meta,
           count(*) FILTER (WHERE t.meta IS NOT NULL AND NOT isnan(t.meta) AND l.taxa_alfabetizacao >= t.meta) AS atingiu
    FROM latest l LEFT JOIN tgt t ON l.id_municipio = t.id_municipio
)
SELECT com_meta, atingiu, com_meta - atingiu AS abaixo,
       CASE WHEN com_meta > 0 THEN round((100.0 * atingiu)::DECIMAL(38,10) / com_meta, 1)::DOUBLE ELSE 0.0 END AS pct_atingiu,
       CASE WHEN com_meta > 0 THEN round((100.0 * (com_meta - atingiu))::DECIMAL(38,10) / com_meta, 1)::DOUBLE ELSE 0.0 END AS pct_abaixo
FROM c
