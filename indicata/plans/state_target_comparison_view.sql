WITH state_pass AS (
    SELECT * FROM (
        SELECT ano, sigla_uf, serie, rede, (CASE WHEN isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao ELSE round((taxa_alfabetizacao)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS taxa_alfabetizacao,
               (CASE WHEN isnan(media_portugues) THEN media_portugues ELSE round((media_portugues)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS media_portugues
        FROM state_results
    ) WHERE sigla_uf IS NOT NULL AND length(sigla_uf) = 2 AND ano BETWEEN 2020 AND 2030
),
nat_pass AS (SELECT ano, (CASE WHEN isnan(meta_alfabetizacao_2024) THEN meta_alfabetizacao_2024 ELSE round((meta_alfabetizacao_2024)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS meta_alfabetizacao_2024, (CASE WHEN isnan(meta_alfabetizacao_2025) THEN meta_alfabetizacao_2025 ELSE round((meta_alfabetizacao_2025)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS meta_alfabetizacao_2025, (CASE WHEN isnan(meta_alfabetizacao_2026) THEN meta_alfabetizacao_2026 ELSE round((meta_alfabetizacao_2026)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS meta_alfabetizacao_2026, (CASE WHEN isnan(meta_alfabetizacao_2027) THEN meta_alfabetizacao_2027 ELSE round((meta_alfabetizacao_2027)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS meta_alfabetizacao_2027, (CASE WHEN isnan(meta_alfabetizacao_2028) THEN meta_alfabetizacao_2028 ELSE round((meta_alfabetizacao_2028)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS meta_alfabetizacao_2028, (CASE WHEN isnan(meta_alfabetizacao_2029) THEN meta_alfabetizacao_2029 ELSE round((meta_alfabetizacao_2029)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS meta_alfabetizacao_2029, (CASE WHEN isnan(meta_alfabetizacao_2030) THEN meta_alfabetizacao_2030 ELSE round((meta_alfabetizacao_2030)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS meta_alfabetizacao_2030 FROM national_targets WHERE ano BETWEEN 2020 AND 2030),
stgt_pass AS (SELECT ano, sigla_uf, (CASE WHEN isnan(meta_alfabetizacao_2024) THEN meta_alfabetizacao_2024 ELSE round((meta_alfabetizacao_2024)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS meta_alfabetizacao_2024, (CASE WHEN isnan(meta_alfabetizacao_2025) THEN meta_alfabetizacao_2025 ELSE round((meta_alfabetizacao_2025)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS meta_alfabetizacao_2025, (CASE WHEN isnan(meta_alfabetizacao_2026) THEN meta_alfabetizacao_2026 ELSE round((meta_alfabetizacao_2026)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS meta_alfabetizacao_2026, (CASE WHEN isnan(meta_alfabetizacao_2027) THEN meta_alfabetizacao_2027 ELSE round((meta_alfabetizacao_2027)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS meta_alfabetizacao_2027, (CASE WHEN isnan(meta_alfabetizacao_2028) THEN meta_alfabetizacao_2028 ELSE round((meta_alfabetizacao_2028)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS meta_alfabetizacao_2028, (CASE WHEN isnan(meta_alfabetizacao_2029) THEN meta_alfabetizacao_2029 ELSE round((meta_alfabetizacao_2029)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS meta_alfabetizacao_2029, (CASE WHEN isnan(meta_alfabetizacao_2030) THEN meta_alfabetizacao_2030 ELSE round((meta_alfabetizacao_2030)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS meta_alfabetizacao_2030 FROM state_targets WHERE sigla_uf IS NOT NULL AND ano BETWEEN 2020 AND 2030),
comp AS (
    SELECT r.ano, r.sigla_uf, r.taxa_uf, n.meta_alfabetizacao_2025 AS meta_nacional_2025,
           n.meta_alfabetizacao_2030 AS meta_nacional_2030, t.meta_alfabetizacao_2025 AS meta_uf_2025,
           CASE WHEN r.taxa_uf IS NOT NULL AND n.meta_alfabetizacao_2025 IS NOT NULL THEN (CASE WHEN isnan(r.taxa_uf - n.meta_alfabetizacao_2025) THEN r.taxa_uf - n.meta_alfabetizacao_2025 ELSE round((r.taxa_uf - n.meta_alfabetizacao_2025)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) END AS gap_meta_nacional,
           CASE WHEN r.taxa_uf IS NOT NULL AND t.meta_alfabetizacao_2025 IS NOT NULL THEN (CASE WHEN isnan(r.taxa_uf - t.meta_alfabetizacao_2025) THEN r.taxa_uf - t.meta_alfabetizacao_2025 ELSE round((r.taxa_uf - t.meta_alfabetizacao_2025)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) END AS gap_meta_uf,
           CASE WHEN r.taxa_uf >= n.meta_alfabetizacao_2025 THEN 'ATINGIU' ELSE 'NAO_ATINGIU' END AS status_meta
    FROM (SELECT sigla_uf, ano, (CASE WHEN count(CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END) > 0 THEN sign(sum(CAST(round((taxa_alfabetizacao) * 100) AS BIGINT))) * ((2 * abs(sum(CAST(round((taxa_alfabetizacao) * 100) AS BIGINT))) + count(CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END)) // (2 * count(CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END))) / 100.0 END) AS taxa_uf FROM state_pass WHERE rede = '0' GROUP BY sigla_uf, ano) r
    LEFT JOIN nat_pass n ON r.ano = n.ano
    LEFT JOIN stgt_pass t ON r.ano = t.ano AND r.sigla_uf = t.sigla_uf
)
SELECT * FROM comp
