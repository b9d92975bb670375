WITH muni_pass AS (
    SELECT * FROM (
        SELECT ano, id_municipio, serie, rede, (CASE WHEN isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao ELSE round((taxa_alfabetizacao)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS taxa_alfabetizacao,
               (CASE WHEN isnan(media_portugues) THEN media_portugues ELSE round((media_portugues)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS media_portugues, proporcao_aluno_nivel_0, proporcao_aluno_nivel_1, proporcao_aluno_nivel_2, proporcao_aluno_nivel_3, proporcao_aluno_nivel_4, proporcao_aluno_nivel_5, proporcao_aluno_nivel_6, proporcao_aluno_nivel_7, proporcao_aluno_nivel_8
        FROM municipal_results
    ) WHERE id_municipio IS NOT NULL AND length(id_municipio) = 7 AND taxa_alfabetizacao IS NOT NULL AND NOT isnan(taxa_alfabetizacao) AND taxa_alfabetizacao BETWEEN 0 AND 100 AND ano BETWEEN 2020 AND 2030
),
league AS (
    SELECT g.cod_uf, s.uf AS sigla_uf, g.taxa_media FROM (
        SELECT substr(id_municipio, 1, 2) AS cod_uf, (CASE WHEN count(CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END) > 0 THEN sign(sum(CAST(round((taxa_alfabetizacao) * 100) AS BIGINT))) * ((2 * abs(sum(CAST(round((taxa_alfabetizacao) * 100) AS BIGINT))) + count(CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END)) // (2 * count(CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END))) / 100.0 END) AS taxa_media
        FROM muni_pass WHERE rede = '3' GROUP BY substr(id_municipio, 1, 2)
    ) g LEFT JOIN (VALUES ('11','RO'),('12','AC'),('13','AM'),('14','RR'),('15','PA'),('16','AP'),('17','TO'),('21','MA'),('22','PI'),('23','CE'),('24','RN'),('25','PB'),('26','PE'),('27','AL'),('28','SE'),('29','BA'),('31','MG'),('32','ES'),('33','RJ'),('35','SP'),('41','PR'),('42','SC'),('43','RS'),('50','MS'),('51','MT'),('52','GO'),('53','DF')) AS s(prefixo, uf) ON g.cod_uf = s.prefixo
)
SELECT * FROM league ORDER BY taxa_media DESC NULLS LAST, cod_uf
