WITH c AS (
SELECT count(*) AS n,
       count(*) FILTER (WHERE ano IS NULL) AS m_ano,
       count(*) FILTER (WHERE id_municipio IS NULL) AS m_id_municipio,
       count(*) FILTER (WHERE serie IS NULL) AS m_serie,
       count(*) FILTER (WHERE rede IS NULL) AS m_rede,
       count(*) FILTER (WHERE taxa_alfabetizacao IS NULL OR isnan(taxa_alfabetizacao)) AS m_taxa_alfabetizacao,
       count(*) FILTER (WHERE media_portugues IS NULL OR isnan(media_portugues)) AS m_media_portugues,
       count(*) FILTER (WHERE proporcao_aluno_nivel_0 IS NULL OR isnan(proporcao_aluno_nivel_0)) AS m_proporcao_aluno_nivel_0,
       count(*) FILTER (WHERE proporcao_aluno_nivel_1 IS NULL OR isnan(proporcao_aluno_nivel_1)) AS m_proporcao_aluno_nivel_1,
       count(*) FILTER (WHERE proporcao_aluno_nivel_2 IS NULL OR isnan(proporcao_aluno_nivel_2)) AS m_proporcao_aluno_nivel_2,
       count(*) FILTER (WHERE proporcao_aluno_nivel_3 IS NULL OR isnan(proporcao_aluno_nivel_3)) AS m_proporcao_aluno_nivel_3,
       count(*) FILTER (WHERE proporcao_aluno_nivel_4 IS NULL OR isnan(proporcao_aluno_nivel_4)) AS m_proporcao_aluno_nivel_4,
       count(*) FILTER (WHERE proporcao_aluno_nivel_5 IS NULL OR isnan(proporcao_aluno_nivel_5)) AS m_proporcao_aluno_nivel_5,
       count(*) FILTER (WHERE proporcao_aluno_nivel_6 IS NULL OR isnan(proporcao_aluno_nivel_6)) AS m_proporcao_aluno_nivel_6,
       count(*) FILTER (WHERE proporcao_aluno_nivel_7 IS NULL OR isnan(proporcao_aluno_nivel_7)) AS m_proporcao_aluno_nivel_7,
       count(*) FILTER (WHERE proporcao_aluno_nivel_8 IS NULL OR isnan(proporcao_aluno_nivel_8)) AS m_proporcao_aluno_nivel_8
FROM municipal_results
),
long AS (
SELECT 'ano' AS coluna, m_ano AS nulos, n AS cells FROM c
UNION ALL SELECT 'id_municipio' AS coluna, m_id_municipio AS nulos, n AS cells FROM c
UNION ALL SELECT 'serie' AS coluna, m_serie AS nulos, n AS cells FROM c
UNION ALL SELECT 'rede' AS coluna, m_rede AS nulos, n AS cells FROM c
UNION ALL SELECT 'taxa_alfabetizacao' AS coluna, m_taxa_alfabetizacao AS nulos, n AS cells FROM c
UNION ALL SELECT 'media_portugues' AS coluna, m_media_portugues AS nulos, n AS cells FROM c
UNION ALL SELECT 'proporcao_aluno_nivel_0' AS coluna, m_proporcao_aluno_nivel_0 AS nulos, n AS cells FROM c
UNION ALL SELECT 'proporcao_aluno_nivel_1' AS coluna, m_proporcao_aluno_nivel_1 AS nulos, n AS cells FROM c
UNION ALL SELECT 'proporcao_aluno_nivel_2' AS coluna, m_proporcao_aluno_nivel_2 AS nulos, n AS cells FROM c
UNION ALL SELECT 'proporcao_aluno_nivel_3' AS coluna, m_proporcao_aluno_nivel_3 AS nulos, n AS cells FROM c
UNION ALL SELECT 'proporcao_aluno_nivel_4' AS coluna, m_proporcao_aluno_nivel_4 AS nulos, n AS cells FROM c
UNION ALL SELECT 'proporcao_aluno_nivel_5' AS coluna, m_proporcao_aluno_nivel_5 AS nulos, n AS cells FROM c
UNION ALL SELECT 'proporcao_aluno_nivel_6' AS coluna, m_proporcao_aluno_nivel_6 AS nulos, n AS cells FROM c
UNION ALL SELECT 'proporcao_aluno_nivel_7' AS coluna, m_proporcao_aluno_nivel_7 AS nulos, n AS cells FROM c
UNION ALL SELECT 'proporcao_aluno_nivel_8' AS coluna, m_proporcao_aluno_nivel_8 AS nulos, n AS cells FROM c
UNION ALL SELECT NULL, m_ano + m_id_municipio + m_serie + m_rede + m_taxa_alfabetizacao + m_media_portugues + m_proporcao_aluno_nivel_0 + m_proporcao_aluno_nivel_1 + m_proporcao_aluno_nivel_2 + m_proporcao_aluno_nivel_3 + m_proporcao_aluno_nivel_4 + m_proporcao_aluno_nivel_5 + m_proporcao_aluno_nivel_6 + m_proporcao_aluno_nivel_7 + m_proporcao_aluno_nivel_8, n * 15 FROM c
)
SELECT coluna, nulos, round((100.0 * nulos)::DECIMAL(38,10) / cells, 1)::DOUBLE AS pct FROM long WHERE nulos > 0
