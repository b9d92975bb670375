WITH muni_pass AS (
    SELECT * FROM (
        SELECT ano, id_municipio, serie, rede, (CASE WHEN isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao ELSE round((taxa_alfabetizacao)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS taxa_alfabetizacao,
               (CASE WHEN isnan(media_portugues) THEN media_portugues ELSE round((media_portugues)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS media_portugues, proporcao_aluno_nivel_0, proporcao_aluno_nivel_1, proporcao_aluno_nivel_2, proporcao_aluno_nivel_3, proporcao_aluno_nivel_4, proporcao_aluno_nivel_5, proporcao_aluno_nivel_6, proporcao_aluno_nivel_7, proporcao_aluno_nivel_8
        FROM municipal_results
    ) WHERE id_municipio IS NOT NULL AND length(id_municipio) = 7 AND taxa_alfabetizacao IS NOT NULL AND NOT isnan(taxa_alfabetizacao) AND taxa_alfabetizacao BETWEEN 0 AND 100 AND ano BETWEEN 2020 AND 2030
)
SELECT ano, id_municipio, serie, rede, taxa_alfabetizacao, media_portugues, proporcao_aluno_nivel_0, proporcao_aluno_nivel_1, proporcao_aluno_nivel_2, proporcao_aluno_nivel_3, proporcao_aluno_nivel_4, proporcao_aluno_nivel_5, proporcao_aluno_nivel_6, proporcao_aluno_nivel_7, proporcao_aluno_nivel_8 FROM (
    SELECT *, row_number() OVER (PARTITION BY ano, id_municipio, serie, rede ORDER BY taxa_alfabetizacao DESC NULLS LAST, media_portugues DESC NULLS LAST, proporcao_aluno_nivel_0 DESC NULLS LAST, proporcao_aluno_nivel_1 DESC NULLS LAST, proporcao_aluno_nivel_2 DESC NULLS LAST, proporcao_aluno_nivel_3 DESC NULLS LAST, proporcao_aluno_nivel_4 DESC NULLS LAST, proporcao_aluno_nivel_5 DESC NULLS LAST, proporcao_aluno_nivel_6 DESC NULLS LAST, proporcao_aluno_nivel_7 DESC NULLS LAST, proporcao_aluno_nivel_8 DESC NULLS LAST) AS rn FROM muni_pass
) WHERE rn = 1
