WITH muni_pass AS (
    SELECT * FROM (
        SELECT ano, id_municipio, serie, rede, (CASE WHEN isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao ELSE round((taxa_alfabetizacao)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS taxa_alfabetizacao,
               (CASE WHEN isnan(media_portugues) THEN media_portugues ELSE round((media_portugues)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS media_portugues, proporcao_aluno_nivel_0, proporcao_aluno_nivel_1, proporcao_aluno_nivel_2, proporcao_aluno_nivel_3, proporcao_aluno_nivel_4, proporcao_aluno_nivel_5, proporcao_aluno_nivel_6, proporcao_aluno_nivel_7, proporcao_aluno_nivel_8
        FROM municipal_results
    ) WHERE id_municipio IS NOT NULL AND length(id_municipio) = 7 AND taxa_alfabetizacao IS NOT NULL AND NOT isnan(taxa_alfabetizacao) AND taxa_alfabetizacao BETWEEN 0 AND 100 AND ano BETWEEN 2020 AND 2030
),
mtgt_pass AS (
    SELECT ano, id_municipio, (CASE WHEN isnan(meta_alfabetizacao_2024) THEN meta_alfabetizacao_2024 ELSE round((meta_alfabetizacao_2024)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS meta_alfabetizacao_2024, (CASE WHEN isnan(meta_alfabetizacao_2025) THEN meta_alfabetizacao_2025 ELSE round((meta_alfabetizacao_2025)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS meta_alfabetizacao_2025, (CASE WHEN isnan(meta_alfabetizacao_2026) THEN meta_alfabetizacao_2026 ELSE round((meta_alfabetizacao_2026)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS meta_alfabetizacao_2026, (CASE WHEN isnan(meta_alfabetizacao_2027) THEN meta_alfabetizacao_2027 ELSE round((meta_alfabetizacao_2027)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS meta_alfabetizacao_2027, (CASE WHEN isnan(meta_alfabetizacao_2028) THEN meta_alfabetizacao_2028 ELSE round((meta_alfabetizacao_2028)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS meta_alfabetizacao_2028, (CASE WHEN isnan(meta_alfabetizacao_2029) THEN meta_alfabetizacao_2029 ELSE round((meta_alfabetizacao_2029)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS meta_alfabetizacao_2029, (CASE WHEN isnan(meta_alfabetizacao_2030) THEN meta_alfabetizacao_2030 ELSE round((meta_alfabetizacao_2030)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS meta_alfabetizacao_2030, nivel_alfabetizacao
    FROM municipal_targets WHERE id_municipio IS NOT NULL AND ano BETWEEN 2020 AND 2030
),
uav AS (
    SELECT m.id_municipio, m.ano, m.serie, 'municipal' AS rede, m.taxa_alfabetizacao, m.media_portugues,
           t.meta_alfabetizacao_2025 AS meta_2025, t.meta_alfabetizacao_2030 AS meta_2030, t.nivel_alfabetizacao,
           CASE WHEN m.taxa_alfabetizacao IS NOT NULL AND t.meta_alfabetizacao_2025 IS NOT NULL THEN (CASE WHEN isnan(m.taxa_alfabetizacao - t.meta_alfabetizacao_2025) THEN m.taxa_alfabetizacao - t.meta_alfabetizacao_2025 ELSE round((m.taxa_alfabetizacao - t.meta_alfabetizacao_2025)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) END AS gap_meta_2025,
           CASE WHEN m.taxa_alfabetizacao >= t.meta_alfabetizacao_2025 THEN 'ATINGIU' ELSE 'NAO_ATINGIU' END AS status_meta_2025
    FROM muni_pass m LEFT JOIN mtgt_pass t ON m.id_municipio = t.id_municipio AND m.ano = t.ano
    WHERE m.rede = '3'
)
SELECT ano, status_meta_2025, count(*) AS municipios, (CASE WHEN count(CASE WHEN NOT isnan(gap_meta_2025) THEN gap_meta_2025 END) > 0 THEN sign(sum(CAST(round((gap_meta_2025) * 100) AS BIGINT))) * ((2 * abs(sum(CAST(round((gap_meta_2025) * 100) AS BIGINT))) + count(CASE WHEN NOT isnan(gap_meta_2025) THEN gap_meta_2025 END)) // (2 * count(CASE WHEN NOT isnan(gap_meta_2025) THEN gap_meta_2025 END))) / 100.0 END) AS gap_medio FROM uav GROUP BY ano, status_meta_2025
