SELECT ano, id_municipio, serie, rede, count(DISTINCT taxa_alfabetizacao) + max(CAST(taxa_alfabetizacao IS NULL AS INTEGER)) AS versoes,
       min(taxa_alfabetizacao) AS taxa_min, max(taxa_alfabetizacao) AS taxa_max
FROM municipal_results
GROUP BY ano, id_municipio, serie, rede
HAVING count(DISTINCT taxa_alfabetizacao) + max(CAST(taxa_alfabetizacao IS NULL AS INTEGER)) > 1
