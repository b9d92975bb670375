WITH muni_pass AS (
    SELECT * FROM (
        SELECT ano, id_municipio, serie, rede, (CASE WHEN isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao ELSE round((taxa_alfabetizacao)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS taxa_alfabetizacao,
               (CASE WHEN isnan(media_portugues) THEN media_portugues ELSE round((media_portugues)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS media_portugues, proporcao_aluno_nivel_0, proporcao_aluno_nivel_1, proporcao_aluno_nivel_2, proporcao_aluno_nivel_3, proporcao_aluno_nivel_4, proporcao_aluno_nivel_5, proporcao_aluno_nivel_6, proporcao_aluno_nivel_7, proporcao_aluno_nivel_8
        FROM municipal_results
    ) WHERE id_municipio IS NOT NULL AND length(id_municipio) = 7 AND taxa_alfabetizacao IS NOT NULL AND NOT isnan(taxa_alfabetizacao) AND taxa_alfabetizacao BETWEEN 0 AND 100 AND ano BETWEEN 2020 AND 2030
),
d AS (
    SELECT id_municipio, avg(CASE WHEN ano = 2021 THEN taxa_alfabetizacao END) AS taxa_inicial,
           avg(CASE WHEN ano = 2025 THEN taxa_alfabetizacao END) AS taxa_final
    FROM muni_pass WHERE rede = '3' AND serie = 2 AND ano IN (2021, 2025) GROUP BY id_municipio
)
SELECT id_municipio, taxa_inicial, taxa_final, CASE WHEN taxa_final IS NOT NULL AND taxa_inicial IS NOT NULL THEN (CASE WHEN isnan(taxa_final - taxa_inicial) THEN taxa_final - taxa_inicial ELSE round((taxa_final - taxa_inicial)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) END AS variacao_pp FROM d
