WITH state_pass AS (
    SELECT * FROM (
        SELECT ano, sigla_uf, serie, rede, (CASE WHEN isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao ELSE round((taxa_alfabetizacao)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS taxa_alfabetizacao,
               (CASE WHEN isnan(media_portugues) THEN media_portugues ELSE round((media_portugues)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS media_portugues
        FROM state_results
    ) WHERE sigla_uf IS NOT NULL AND length(sigla_uf) = 2 AND ano BETWEEN 2020 AND 2030
),
latest AS (
    SELECT sigla_uf, ano, taxa_alfabetizacao FROM state_pass
    WHERE ano = (SELECT max(ano) FROM state_pass) AND rede = '3' AND serie = 2
),
tgt AS (
    SELECT sigla_uf, (CASE WHEN isnan(meta_alfabetizacao_2025) THEN meta_alfabetizacao_2025 ELSE round((meta_alfabetizacao_2025)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS meta_2025, (CASE WHEN isnan(meta_alfabetizacao_2030) THEN meta_alfabetizacao_2030 ELSE round((meta_alfabetizacao_2030)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS meta_2030 FROM (
        SELECT *, row_number() OVER (PARTITION BY sigla_uf ORDER BY ano DESC NULLS LAST, meta_alfabetizacao_2025 DESC NULLS LAST, meta_alfabetizacao_2030 DESC NULLS LAST) AS rn
        FROM state_targets WHERE sigla_uf IS NOT NULL) WHERE rn = 1
)
SELECT l.sigla_uf, l.taxa_alfabetizacao, t.meta_2025, t.meta_2030,
       CASE WHEN l.taxa_alfabetizacao IS NOT NULL AND t.meta_2025 IS NOT NULL THEN (CASE WHEN isnan(l.taxa_alfabetizacao - t.meta_2025) THEN l.taxa_alfabetizacao - t.meta_2025 ELSE round((l.taxa_alfabetizacao - t.meta_2025)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) END AS gap_2025,
       CASE WHEN CASE WHEN l.taxa_alfabetizacao IS NOT NULL AND t.meta_2025 IS NOT NULL THEN (CASE WHEN isnan(l.taxa_alfabetizacao - t.meta_2025) THEN l.taxa_alfabetizacao - t.meta_2025 ELSE round((l.taxa_alfabetizacao - t.meta_2025)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) END >= 0 THEN 'ATINGIU' ELSE 'NAO_ATINGIU' END AS status
FROM latest l LEFT JOIN tgt t ON l.sigla_uf = t.sigla_uf
