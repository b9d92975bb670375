WITH state_pass AS (
    SELECT * FROM (
        SELECT ano, sigla_uf, serie, rede, (CASE WHEN isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao ELSE round((taxa_alfabetizacao)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS taxa_alfabetizacao,
               (CASE WHEN isnan(media_portugues) THEN media_portugues ELSE round((media_portugues)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS media_portugues
        FROM state_results
    ) WHERE sigla_uf IS NOT NULL AND length(sigla_uf) = 2 AND ano BETWEEN 2020 AND 2030
),
trend AS (
    SELECT sigla_uf, ano, serie, (CASE WHEN count(CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END) > 0 THEN sign(sum(CAST(round((taxa_alfabetizacao) * 100) AS BIGINT))) * ((2 * abs(sum(CAST(round((taxa_alfabetizacao) * 100) AS BIGINT))) + count(CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END)) // (2 * count(CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END))) / 100.0 END) AS taxa_media, (CASE WHEN isnan(min(taxa_alfabetizacao)) THEN min(taxa_alfabetizacao) ELSE round((min(taxa_alfabetizacao))::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS taxa_min,
           (CASE WHEN isnan(max(taxa_alfabetizacao)) THEN max(taxa_alfabetizacao) ELSE round((max(taxa_alfabetizacao))::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS taxa_max, (CASE WHEN isnan(stddev_samp(taxa_alfabetizacao)) THEN stddev_samp(taxa_alfabetizacao) ELSE round((stddev_samp(taxa_alfabetizacao))::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS taxa_desvio,
           (CASE WHEN count(CASE WHEN NOT isnan(media_portugues) THEN media_portugues END) > 0 THEN sign(sum(CAST(round((media_portugues) * 100) AS BIGINT))) * ((2 * abs(sum(CAST(round((media_portugues) * 100) AS BIGINT))) + count(CASE WHEN NOT isnan(media_portugues) THEN media_portugues END)) // (2 * count(CASE WHEN NOT isnan(media_portugues) THEN media_portugues END))) / 100.0 END) AS media_portugues_media
    FROM state_pass WHERE rede = '3' GROUP BY sigla_uf, ano, serie
)
SELECT sigla_uf, ano, serie, taxa_media, taxa_min, taxa_max, taxa_desvio FROM trend ORDER BY sigla_uf NULLS FIRST, ano NULLS FIRST, serie NULLS FIRST
