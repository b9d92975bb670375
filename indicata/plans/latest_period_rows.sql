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
)
SELECT * FROM latest
